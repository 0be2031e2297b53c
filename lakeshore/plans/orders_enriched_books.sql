-- Order items joined to the catalog on the item's book id.
SELECT o.order_id, o.order_timestamp, o.customer_id, o.quantity, o.total, o.books, o.book,
       b.book_id, b.title, b.author, b.category, b.price
FROM (SELECT *, unnest(books) AS book FROM book_orders) o
JOIN catalog_books b ON o.book.book_id = b.book_id

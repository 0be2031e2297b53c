-- Orders with items bought in two or more copies, with those items.
SELECT order_id, list_filter(books, lambda x: x.quantity >= 2) AS multiple_copies
FROM book_orders
WHERE len(list_filter(books, lambda x: x.quantity >= 2)) > 0

-- One row per ordered item.
SELECT order_id, customer_id, unnest(books) AS book FROM book_orders

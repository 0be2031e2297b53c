-- Distinct rows found in either order drop.
SELECT * FROM book_orders UNION SELECT * FROM new_orders

-- Distinct rows found in both order drops.
SELECT * FROM book_orders INTERSECT SELECT * FROM new_orders

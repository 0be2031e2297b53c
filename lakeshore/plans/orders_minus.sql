-- Distinct rows of the orders table found nowhere in the new drop.
SELECT * FROM book_orders EXCEPT SELECT * FROM new_orders

-- Orders table after overwriting it with the new drop.
SELECT * FROM new_orders

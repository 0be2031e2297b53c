-- Orders table after appending the new drop: both inputs as a multiset.
SELECT * FROM book_orders UNION ALL SELECT * FROM new_orders

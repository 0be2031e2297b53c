-- Orders table after replacing it with the orders Parquet files.
SELECT * FROM book_orders

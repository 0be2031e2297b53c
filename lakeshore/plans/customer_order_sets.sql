-- Per customer: distinct order ids and distinct per-order book-id lists, sorted.
SELECT customer_id,
       list_sort(list_distinct(list(order_id)), 'ASC', 'NULLS FIRST') AS orders_set,
       list_sort(list_distinct(list(list_transform(books, lambda x: x.book_id))), 'ASC', 'NULLS FIRST') AS books_set
FROM book_orders
GROUP BY customer_id

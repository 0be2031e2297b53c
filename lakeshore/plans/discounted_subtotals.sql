-- Item subtotals after a 20% discount, truncated toward zero.
SELECT order_id, books,
       list_transform(books, lambda x: CAST(trunc(x.subtotal * 0.8) AS INTEGER)) AS subtotal_after_discount
FROM book_orders

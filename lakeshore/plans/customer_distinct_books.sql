-- Per customer: distinct per-order book-id lists, and the distinct book ids of
-- all of them with a NULL id kept once.
WITH g AS (
  SELECT customer_id, list_distinct(list(list_transform(books, lambda x: x.book_id))) AS lists
  FROM book_orders GROUP BY customer_id),
f AS (SELECT customer_id, lists, flatten(lists) AS flat FROM g)
SELECT customer_id,
       list_sort(lists, 'ASC', 'NULLS FIRST') AS before_flatten,
       list_sort(list_distinct(flat) ||
                 CASE WHEN len(flat) > len(list_filter(flat, lambda x: x IS NOT NULL))
                      THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END,
                 'ASC', 'NULLS FIRST') AS after_flatten
FROM f

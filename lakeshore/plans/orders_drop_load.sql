-- Each distinct row of the new drop: already loaded, contradicting another order, or new.
WITH known AS (SELECT DISTINCT * FROM book_orders),
     fresh AS (SELECT * FROM new_orders EXCEPT SELECT * FROM book_orders)
SELECT *, 'skipped' AS outcome FROM (SELECT * FROM new_orders INTERSECT SELECT * FROM book_orders)
UNION ALL
SELECT *, CASE WHEN order_id IS NULL
                 OR order_id IN (SELECT order_id FROM known WHERE order_id IS NOT NULL)
                 OR order_id IN (SELECT order_id FROM (SELECT DISTINCT * FROM new_orders)
                                 WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
               THEN 'quarantined' ELSE 'loaded' END
FROM fresh

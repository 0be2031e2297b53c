-- Books bought per customer and UTC day, over orders with a known customer
-- and a positive quantity. Names come from the profile JSON.
WITH c AS (
  SELECT customer_id,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS f_name,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.last_name') END AS l_name
  FROM shop_customers)
SELECT o.customer_id, c.f_name, c.l_name,
       make_timestamp((o.order_timestamp - o.order_timestamp % 86400) * 1000000) AS order_date,
       CAST(sum(o.quantity) AS BIGINT) AS books_counts
FROM book_orders o JOIN c ON o.customer_id = c.customer_id
WHERE o.quantity > 0
GROUP BY ALL

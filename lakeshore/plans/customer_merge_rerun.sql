-- Customers after the upsert merge ran twice; the second run changes nothing,
-- so this equals one merge: fill missing emails, insert new customers.
WITH s AS (
  SELECT customer_id, email, profile, updated FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY updated DESC NULLS LAST, email DESC NULLS LAST, profile DESC NULLS LAST) AS rn
    FROM customer_updates WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT t.customer_id,
       CASE WHEN t.email IS NULL AND s.email IS NOT NULL THEN s.email ELSE t.email END AS email,
       t.profile,
       CASE WHEN t.email IS NULL AND s.email IS NOT NULL THEN s.updated ELSE t.updated END AS updated
FROM shop_customers t LEFT JOIN s ON t.customer_id = s.customer_id
UNION ALL
SELECT s.customer_id, s.email, s.profile, s.updated FROM s
WHERE s.customer_id NOT IN (SELECT customer_id FROM shop_customers)

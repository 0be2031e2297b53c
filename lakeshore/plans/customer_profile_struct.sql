-- Profile parsed into address, first_name, gender and last_name.
WITH p AS (
  SELECT customer_id,
         CASE WHEN json_valid(profile) THEN from_json(profile,
           '{"address":{"city":"VARCHAR","country":"VARCHAR","street":"VARCHAR"},"first_name":"VARCHAR","gender":"VARCHAR","last_name":"VARCHAR"}') END AS s
  FROM shop_customers)
SELECT customer_id, s.address AS address, s.first_name AS first_name, s.gender AS gender,
       s.last_name AS last_name
FROM p

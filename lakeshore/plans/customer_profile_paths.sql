-- First name and country read from the profile JSON.
SELECT customer_id,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS first_name,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
FROM shop_customers

-- Kind of site by the email's ending.
SELECT email,
       CASE WHEN email LIKE '%.com' THEN 'Commercial business'
            WHEN email LIKE '%.org' THEN 'Non-profits organization'
            WHEN email LIKE '%.edu' THEN 'Educational institution'
            ELSE 'Unknow extenstion for domain: ' || string_split(email, '@')[2] END AS domain_category
FROM shop_customers

-- Staff with 100 added to the salary of names starting with 'A'.
SELECT id, name, CASE WHEN name LIKE 'A%' THEN salary + 100 ELSE salary END AS salary, city FROM staff

-- Passed and failed rows per rule; NULL counts as failing.
SELECT 'valid_order_number' AS rule, 'book_orders' AS dataset,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL) AS BIGINT) AS passed_records,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failed_records
FROM book_orders
UNION ALL
SELECT 'valid_email', 'enrollments',
       CAST(count(*) FILTER (WHERE s.email IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE s.email IS NULL) AS BIGINT)
FROM enrollments e LEFT JOIN students s ON e.student_id = s.student_id

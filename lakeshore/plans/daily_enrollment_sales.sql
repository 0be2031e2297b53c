-- Enrollment amount per UTC calendar day, known students only.
SELECT CAST(make_timestamp(enroll_timestamp * 1000000) AS DATE) AS enroll_timestamp,
       CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) AS enrollments_amount
FROM enrollments
WHERE student_id IN (SELECT student_id FROM students)
GROUP BY 1

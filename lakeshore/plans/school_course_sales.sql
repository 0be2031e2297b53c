WITH i AS (SELECT unnest(courses) AS item FROM enrollments
           WHERE student_id IN (SELECT student_id FROM students))
SELECT c.course_id, nullif(c.title, '') AS title, nullif(c.category, '') AS category, c.price,
       count(i.item) AS enrollments_count, sum(i.item.subtotal) AS sales_amount
FROM courses c LEFT JOIN i ON i.item.course_id = c.course_id
GROUP BY ALL

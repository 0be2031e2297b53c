-- Letter grade per student: A from 3.5, B from 2.75, C from 2, else F.
SELECT student_id, gpa,
       CASE WHEN gpa >= 3.5 THEN 'A' WHEN gpa >= 2.75 THEN 'B' WHEN gpa >= 2 THEN 'C' ELSE 'F' END AS letter_grade
FROM students

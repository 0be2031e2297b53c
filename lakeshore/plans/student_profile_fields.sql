-- Surname and city per student from the profile JSON.
SELECT student_id, email,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.last_name') END AS student_surname,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.city') END AS student_city
FROM students

-- The ten countries with most students; ties by country, NULL first.
SELECT country, CAST(count(*) AS BIGINT) AS students_count
FROM (SELECT CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
      FROM students)
GROUP BY country
ORDER BY students_count DESC, country ASC NULLS FIRST
LIMIT 10

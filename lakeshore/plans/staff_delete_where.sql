-- Staff without the rows earning under 3000; NULL salaries are kept.
SELECT * FROM staff WHERE NOT coalesce(salary < 3000, false)

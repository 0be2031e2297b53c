-- The external staff table's files read back after both tables were dropped.
SELECT * FROM staff

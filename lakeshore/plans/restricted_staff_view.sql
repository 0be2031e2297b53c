-- Staff rows whose city is exactly 'Paris'.
SELECT * FROM staff WHERE city = 'Paris'

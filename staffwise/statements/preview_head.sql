SELECT * FROM ({clean_employees}) ORDER BY riga LIMIT 5

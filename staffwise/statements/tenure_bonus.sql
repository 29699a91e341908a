SELECT riga, bonus FROM ({clean_employees})

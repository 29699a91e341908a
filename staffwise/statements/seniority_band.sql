SELECT riga, anzianita FROM ({clean_employees})

SELECT riga, age AS eta FROM ({raw_checks}) WHERE age BETWEEN 16 AND 70

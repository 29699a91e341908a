SELECT riga, age AS eta FROM ({raw_checks})

SELECT riga, parsed_date AS data_assunzione FROM ({raw_checks})

SELECT riga, dt AS data_assunzione, futura FROM ({raw_checks})

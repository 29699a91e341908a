SELECT riga, sal AS stipendio, negativo FROM ({raw_checks})

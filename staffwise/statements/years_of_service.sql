SELECT riga, anni_di_servizio FROM ({clean_employees})

SELECT riga, stipendio_orario FROM ({clean_employees})

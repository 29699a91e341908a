SELECT riga, fascia_stipendio FROM ({clean_employees})

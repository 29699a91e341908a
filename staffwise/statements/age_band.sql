SELECT riga, fascia_eta FROM ({clean_employees})

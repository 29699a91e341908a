SELECT riga, reparto, stipendio, valutazione_stipendio FROM ({clean_employees})

SELECT anni_di_servizio, stipendio, reparto FROM ({clean_employees})

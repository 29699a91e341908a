SELECT riga, stipendio, coalesce(stipendio_riempito = 'globale', false) AS riempito_globale FROM ({imputed})

SELECT riga, data_assunzione, coalesce(data_riempita = 'globale', false) AS riempito_globale FROM ({imputed})

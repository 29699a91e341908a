SELECT riga, reparto, CASE WHEN data_riempita = 'globale' THEN NULL ELSE data_assunzione END AS data_assunzione
FROM ({imputed})

SELECT riga, reparto, CASE WHEN stipendio_riempito = 'globale' THEN NULL ELSE stipendio END AS stipendio
FROM ({imputed})

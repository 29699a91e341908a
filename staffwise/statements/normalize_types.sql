SELECT riga, CAST(trunc(age) AS BIGINT) AS eta, stipendio, data_assunzione FROM ({imputed})

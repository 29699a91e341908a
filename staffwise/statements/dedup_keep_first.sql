SELECT riga, id, CAST(copie AS BIGINT) AS copie FROM ({survivors}) WHERE copy_rank = 1

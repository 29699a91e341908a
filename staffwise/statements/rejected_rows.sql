SELECT riga, id, motivo FROM ({raw_checks}) WHERE motivo IS NOT NULL
UNION ALL
SELECT riga, id, 'duplicato' FROM ({survivors}) WHERE copy_rank > 1

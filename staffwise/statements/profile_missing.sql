WITH m AS (
  SELECT 'id' AS colonna, count(*) FILTER (WHERE id IS NULL) AS n FROM dipendenti_grezzi
  UNION ALL SELECT 'nome', count(*) FILTER (WHERE nome IS NULL) FROM dipendenti_grezzi
  UNION ALL SELECT 'cognome', count(*) FILTER (WHERE cognome IS NULL) FROM dipendenti_grezzi
  UNION ALL SELECT 'eta', count(*) FILTER (WHERE eta IS NULL) FROM dipendenti_grezzi
  UNION ALL SELECT 'stipendio', count(*) FILTER (WHERE stipendio IS NULL OR isnan(stipendio)) FROM dipendenti_grezzi
  UNION ALL SELECT 'data_assunzione', count(*) FILTER (WHERE data_assunzione IS NULL) FROM dipendenti_grezzi
  UNION ALL SELECT 'reparto', count(*) FILTER (WHERE reparto IS NULL) FROM dipendenti_grezzi
  UNION ALL SELECT 'riga', count(*) FILTER (WHERE riga IS NULL) FROM dipendenti_grezzi
)
SELECT colonna, n::BIGINT AS valori_mancanti FROM m WHERE n > 0

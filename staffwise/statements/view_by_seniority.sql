SELECT anzianita, count(*)::BIGINT AS numero_dipendenti, avg(stipendio) AS stipendio_medio,
  min(stipendio) AS stipendio_min, max(stipendio) AS stipendio_max
FROM ({clean_employees}) GROUP BY anzianita

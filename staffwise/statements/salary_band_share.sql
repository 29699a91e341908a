WITH counts AS (
  SELECT fascia_stipendio, count(*) AS n FROM ({clean_employees})
  WHERE fascia_stipendio IS NOT NULL GROUP BY fascia_stipendio
)
SELECT fascia_stipendio, n::BIGINT AS numero_dipendenti,
  round_even(1000.0 * n / (SELECT sum(n) FROM counts), 0) / 10 AS percentuale
FROM counts

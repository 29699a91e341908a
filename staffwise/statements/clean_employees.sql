-- Clean employee table, written row by row in plain SQL (DuckDB dialect) as an
-- independent statement of the cleaning rules: copies are ranked with
-- ROW_NUMBER and medians are read off ranked rows. {as_of} is the run's clock.
WITH imputed AS ({imputed}),
years AS (
  SELECT *,
    CAST(trunc(age) AS BIGINT) AS eta,
    round_even(CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(data_assunzione)) / 86400000000.0) AS DOUBLE)
               / CAST(365.25 AS DOUBLE) * 10, 0) / 10 AS y
  FROM imputed
),
derived AS (
  SELECT riga, id, nome, cognome, eta, stipendio, data_assunzione, reparto,
    CASE WHEN y <= 0 THEN 0.0 ELSE y END AS anni_di_servizio,
    round_even(stipendio / 2080 * 100, 0) / 100 AS stipendio_orario,
    CASE WHEN eta >= 0 AND eta < 30 THEN '20-30' WHEN eta >= 30 AND eta < 40 THEN '31-40'
         WHEN eta >= 40 AND eta < 50 THEN '41-50' WHEN eta >= 50 THEN '50+' END AS fascia_eta,
    CASE WHEN stipendio >= 0 AND stipendio < 40000 THEN 'Basso'
         WHEN stipendio >= 40000 AND stipendio < 50000 THEN 'Medio'
         WHEN stipendio >= 50000 AND stipendio < 'inf'::DOUBLE THEN 'Alto' END AS fascia_stipendio
  FROM years
),
tiered AS (
  SELECT *,
    CAST(CASE WHEN anni_di_servizio < 2 THEN 500 WHEN anni_di_servizio < 5 THEN 1000 ELSE 2000 END AS BIGINT) AS bonus,
    CASE WHEN anni_di_servizio >= -1 AND anni_di_servizio < 2 THEN 'Junior'
         WHEN anni_di_servizio >= 2 AND anni_di_servizio < 5 THEN 'Mid'
         WHEN anni_di_servizio >= 5 AND anni_di_servizio < 8 THEN 'Senior'
         WHEN anni_di_servizio >= 8 THEN 'Expert' END AS anzianita,
    avg(stipendio) OVER (PARTITION BY reparto) AS dept_after
  FROM derived
)
SELECT id, nome, cognome, eta, stipendio, data_assunzione, reparto, anni_di_servizio, stipendio_orario,
  fascia_eta, fascia_stipendio, bonus, anzianita,
  CASE WHEN stipendio > dept_after * 1.1 THEN 'Sopra Media'
       WHEN stipendio < dept_after * 0.9 THEN 'Sotto Media'
       ELSE 'Nella Media' END AS valutazione_stipendio,
  riga
FROM tiered

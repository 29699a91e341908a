-- Fill values per department, and the global fallback row (reparto null):
-- mean of known salaries, median of known hire dates (midpoint of the two
-- middle values rounded down to the microsecond), and missing counts.
WITH s AS (SELECT * FROM ({survivors}) WHERE copy_rank = 1),
keyed AS (
  SELECT false AS globale, reparto, sal, dt FROM s
  UNION ALL SELECT true, NULL, sal, dt FROM s
),
ranked AS (
  SELECT globale, reparto, epoch_us(dt) AS us,
    row_number() OVER (PARTITION BY globale, reparto ORDER BY dt) - 1 AS k,
    count(*) OVER (PARTITION BY globale, reparto) AS n
  FROM keyed WHERE dt IS NOT NULL
),
medians AS (
  SELECT globale, reparto,
    min(us) FILTER (WHERE k = floor((n - 1) / 2)) AS lo,
    max(us) FILTER (WHERE k = ceil((n - 1) / 2)) AS hi
  FROM ranked GROUP BY globale, reparto
),
means AS (
  SELECT globale, reparto, avg(sal) AS stipendio_medio,
    CAST(count(*) FILTER (WHERE sal IS NULL) AS BIGINT) AS stipendio_mancanti,
    CAST(count(*) FILTER (WHERE dt IS NULL) AS BIGINT) AS date_mancanti
  FROM keyed GROUP BY globale, reparto
)
SELECT m.reparto, m.stipendio_medio,
  make_timestamp(CAST(md.lo + floor((md.hi - md.lo) / 2) AS BIGINT)) AS data_mediana,
  m.stipendio_mancanti, m.date_mancanti, m.globale
FROM means m LEFT JOIN medians md ON m.globale = md.globale AND m.reparto IS NOT DISTINCT FROM md.reparto

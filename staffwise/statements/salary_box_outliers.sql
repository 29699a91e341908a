-- Clean rows whose salary lies beyond their department's whiskers.
WITH c AS MATERIALIZED (SELECT * FROM ({clean_employees}) WHERE stipendio IS NOT NULL),
v AS (
  SELECT reparto, stipendio AS x,
    row_number() OVER (PARTITION BY reparto ORDER BY stipendio) - 1 AS k,
    count(*) OVER (PARTITION BY reparto) AS n
  FROM c
),
pos AS (
  SELECT reparto, n, x, k,
    CAST(n - 1 AS DOUBLE) * 0.25 AS p1, CAST(n - 1 AS DOUBLE) * 0.5 AS p2, CAST(n - 1 AS DOUBLE) * 0.75 AS p3
  FROM v
),
ends AS (
  SELECT reparto, n,
    max(x) FILTER (WHERE k = floor(p1)) AS lo1, max(x) FILTER (WHERE k = ceil(p1)) AS hi1, max(p1 - floor(p1)) AS t1,
    max(x) FILTER (WHERE k = floor(p2)) AS lo2, max(x) FILTER (WHERE k = ceil(p2)) AS hi2, max(p2 - floor(p2)) AS t2,
    max(x) FILTER (WHERE k = floor(p3)) AS lo3, max(x) FILTER (WHERE k = ceil(p3)) AS hi3, max(p3 - floor(p3)) AS t3
  FROM pos GROUP BY reparto, n
),
q AS (
  SELECT reparto, n,
    CASE WHEN t1 >= 0.5 THEN hi1 - (hi1 - lo1) * (1 - t1) ELSE lo1 + (hi1 - lo1) * t1 END AS q1,
    CASE WHEN t2 >= 0.5 THEN hi2 - (hi2 - lo2) * (1 - t2) ELSE lo2 + (hi2 - lo2) * t2 END AS mediana,
    CASE WHEN t3 >= 0.5 THEN hi3 - (hi3 - lo3) * (1 - t3) ELSE lo3 + (hi3 - lo3) * t3 END AS q3
  FROM ends
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q),
w AS (
  SELECT f.reparto, f.n, f.q1, f.mediana, f.q3,
    least(f.q1, min(c.stipendio) FILTER (WHERE c.stipendio >= f.lo_fence)) AS baffo_inferiore,
    greatest(f.q3, max(c.stipendio) FILTER (WHERE c.stipendio <= f.hi_fence)) AS baffo_superiore
  FROM f JOIN c ON c.reparto = f.reparto
  GROUP BY f.reparto, f.n, f.q1, f.mediana, f.q3, f.lo_fence, f.hi_fence
),
box AS (
  SELECT w.reparto, w.n::BIGINT AS numero, w.q1, w.mediana, w.q3, w.baffo_inferiore, w.baffo_superiore,
    (SELECT count(*) FROM c WHERE c.reparto = w.reparto
       AND (c.stipendio < w.baffo_inferiore OR c.stipendio > w.baffo_superiore))::BIGINT AS numero_outlier
  FROM w
)
SELECT c.riga, c.reparto, c.stipendio
FROM c JOIN box ON c.reparto = box.reparto
WHERE c.stipendio < box.baffo_inferiore OR c.stipendio > box.baffo_superiore

WITH v AS (SELECT stipendio AS x FROM ({clean_employees}) WHERE stipendio IS NOT NULL),
r0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
r AS (
  SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
  FROM r0 WHERE lo IS NOT NULL
),
rw AS (SELECT lo, hi, (hi - lo) / 20 AS w FROM r),
binned AS (
  SELECT (SELECT count(*) FROM range(1, 20) e(i), rw WHERE rw.lo + e.i * rw.w <= v.x) AS bin FROM v
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT b.i::INTEGER AS bin,
  CASE WHEN b.i = 0 THEN rw.lo ELSE rw.lo + b.i * rw.w END AS inizio,
  CASE WHEN b.i = 19 THEN rw.hi ELSE rw.lo + (b.i + 1) * rw.w END AS fine,
  coalesce(counts.n, 0)::BIGINT AS conteggio
FROM range(0, 20) b(i) CROSS JOIN rw LEFT JOIN counts ON counts.bin = b.i
ORDER BY bin

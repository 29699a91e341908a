-- The headcount of every department at every moment at which anything happened.
WITH h AS (SELECT * FROM ({employee_history_intervals}) WHERE in_forza AND valido_da <= TIMESTAMP '{al}' AND valido_da IS DISTINCT FROM valido_a),
places AS (SELECT reparto, false AS azienda, valido_da, valido_a FROM h UNION ALL SELECT NULL, true, valido_da, valido_a FROM h),
moves AS (
  SELECT reparto, azienda, valido_da AS t, 1 AS d FROM places
  UNION ALL SELECT reparto, azienda, valido_a, -1 FROM places WHERE valido_a <= TIMESTAMP '{al}'
),
moments AS (SELECT reparto, azienda, t, sum(d) AS d FROM moves GROUP BY ALL),
counts AS (
  SELECT reparto, azienda, t, sum(d) OVER w AS n, coalesce(lead(t) OVER w, TIMESTAMP '{al}') AS until FROM moments
  WINDOW w AS (PARTITION BY azienda, reparto ORDER BY t)
),
tops AS (SELECT *, max(n) OVER (PARTITION BY azienda, reparto) AS top, last_value(n) OVER (PARTITION BY azienda, reparto ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS now FROM counts)
SELECT reparto, azienda, top::BIGINT AS massimo, min(t) AS raggiunto_il, (sum(epoch_us(until) - epoch_us(t)) / 86400000000.0)::DOUBLE AS giorni_al_massimo, max(now)::BIGINT AS attuale
FROM tops WHERE n = top AND top > 0 GROUP BY reparto, azienda, top

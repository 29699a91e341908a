WITH months AS (
  SELECT CAST(m AS DATE) AS mese, m AS da, m + INTERVAL 1 MONTH AS a
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(valido_dal) FROM movimenti_personale)), TIMESTAMP '{al}', INTERVAL 1 MONTH)) AS m)
),
parts AS (
  SELECT mese, reparto, dipendente_id, stipendio, epoch_us(least(a, valido_a)) - epoch_us(greatest(da, valido_da)) AS us
  FROM ({history_until}) JOIN months ON valido_da < a AND valido_a > da WHERE in_forza AND valido_da < valido_a
)
SELECT mese, reparto, coalesce(sum(stipendio * us / 86400000000.0 / 365.25), 0)::DOUBLE AS costo, (sum(us) / 86400000000.0)::DOUBLE AS giorni,
  (coalesce(sum(us) FILTER (WHERE stipendio IS NULL), 0) / 86400000000.0)::DOUBLE AS giorni_senza_stipendio, count(DISTINCT dipendente_id)::BIGINT AS dipendenti
FROM parts GROUP BY mese, reparto

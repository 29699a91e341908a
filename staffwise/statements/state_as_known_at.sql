-- Every employee's state at every month's end, once from all events and once from those that had arrived.
WITH e AS (SELECT * FROM ({first_deliveries})),
months AS (
  SELECT CAST(m AS DATE) AS mese, m + INTERVAL 1 MONTH AS fine
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(valido_dal) FROM e)), TIMESTAMP '{al}', INTERVAL 1 MONTH)) AS m)
  WHERE m + INTERVAL 1 MONTH <= TIMESTAMP '{al}'
),
tagged AS (
  SELECT m.mese, e.dipendente_id, e.ricevuto_il < m.fine AS noto, (e.valido_dal, e.evento_id) AS o, e.valido_dal, e.tipo,
    CASE WHEN tipo IN ('ASSUNZIONE', 'TRASFERIMENTO') AND regexp_matches(reparto, '[^{blank}]') THEN reparto END AS r,
    CASE WHEN tipo IN ('ASSUNZIONE', 'VARIAZIONE_STIPENDIO') AND NOT isnan(stipendio) AND stipendio >= 0 THEN stipendio END AS s
  FROM e JOIN months m ON e.valido_dal < m.fine
),
states AS (
  SELECT mese, dipendente_id, bool_or(noto) AS noto_allora,
    arg_max(r, o) FILTER (WHERE noto AND r IS NOT NULL) AS reparto_allora, arg_max(r, o) FILTER (WHERE r IS NOT NULL) AS reparto_oggi,
    arg_max(s, o) FILTER (WHERE noto AND s IS NOT NULL) AS stipendio_allora, arg_max(s, o) FILTER (WHERE s IS NOT NULL) AS stipendio_oggi,
    arg_max(valido_dal, o) FILTER (WHERE noto AND tipo = 'ASSUNZIONE') AS data_assunzione_allora,
    arg_max(valido_dal, o) FILTER (WHERE tipo = 'ASSUNZIONE') AS data_assunzione_oggi,
    CASE WHEN bool_or(noto) THEN coalesce(arg_max(tipo = 'ASSUNZIONE', o) FILTER (WHERE noto AND tipo IN ('ASSUNZIONE', 'CESSAZIONE')), true) END AS in_forza_allora,
    coalesce(arg_max(tipo = 'ASSUNZIONE', o) FILTER (WHERE tipo IN ('ASSUNZIONE', 'CESSAZIONE')), true) AS in_forza_oggi
  FROM tagged GROUP BY mese, dipendente_id
)
SELECT * FROM states
WHERE NOT noto_allora OR (reparto_allora, stipendio_allora, data_assunzione_allora, in_forza_allora)
  IS DISTINCT FROM (reparto_oggi, stipendio_oggi, data_assunzione_oggi, in_forza_oggi)

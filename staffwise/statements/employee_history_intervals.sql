WITH e AS (SELECT * FROM ({first_deliveries})),
tagged AS (
  SELECT evento_id, dipendente_id, valido_dal,
    CASE WHEN tipo IN ('ASSUNZIONE', 'TRASFERIMENTO') AND regexp_matches(reparto, '[^{blank}]') THEN reparto END AS r,
    CASE WHEN tipo IN ('ASSUNZIONE', 'VARIAZIONE_STIPENDIO') AND NOT isnan(stipendio) AND stipendio >= 0
         THEN stipendio END AS s,
    CASE WHEN tipo IN ('ASSUNZIONE', 'CESSAZIONE') THEN tipo = 'ASSUNZIONE' END AS f
  FROM e
)
SELECT evento_id, dipendente_id, valido_dal AS valido_da,
  lead(valido_dal) OVER (PARTITION BY dipendente_id ORDER BY valido_dal, evento_id) AS valido_a,
  last_value(r IGNORE NULLS) OVER w AS reparto,
  last_value(s IGNORE NULLS) OVER w AS stipendio,
  coalesce(last_value(f IGNORE NULLS) OVER w, true) AS in_forza
FROM tagged
WINDOW w AS (PARTITION BY dipendente_id ORDER BY valido_dal, evento_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

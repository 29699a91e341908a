-- Current state per employee from the events effective up to {al}: each field
-- from the latest event (by valido_dal, then evento_id) that sets it (shared step).
WITH e AS (SELECT * FROM ({first_deliveries}) WHERE valido_dal <= TIMESTAMP '{al}'),
dept AS (
  SELECT dipendente_id, reparto FROM (
    SELECT dipendente_id, reparto,
      row_number() OVER (PARTITION BY dipendente_id ORDER BY valido_dal DESC, evento_id DESC) AS rn
    FROM e WHERE tipo IN ('ASSUNZIONE', 'TRASFERIMENTO') AND regexp_matches(reparto, '[^{blank}]')
  ) WHERE rn = 1
),
pay AS (
  SELECT dipendente_id, stipendio FROM (
    SELECT dipendente_id, stipendio,
      row_number() OVER (PARTITION BY dipendente_id ORDER BY valido_dal DESC, evento_id DESC) AS rn
    FROM e WHERE tipo IN ('ASSUNZIONE', 'VARIAZIONE_STIPENDIO') AND NOT isnan(stipendio) AND stipendio >= 0
  ) WHERE rn = 1
),
hire AS (
  SELECT dipendente_id, valido_dal AS data_assunzione FROM (
    SELECT dipendente_id, valido_dal,
      row_number() OVER (PARTITION BY dipendente_id ORDER BY valido_dal DESC, evento_id DESC) AS rn
    FROM e WHERE tipo = 'ASSUNZIONE'
  ) WHERE rn = 1
),
status AS (
  SELECT dipendente_id, tipo = 'ASSUNZIONE' AS in_forza FROM (
    SELECT dipendente_id, tipo,
      row_number() OVER (PARTITION BY dipendente_id ORDER BY valido_dal DESC, evento_id DESC) AS rn
    FROM e WHERE tipo IN ('ASSUNZIONE', 'CESSAZIONE')
  ) WHERE rn = 1
),
last AS (
  SELECT dipendente_id, evento_id AS ultimo_evento_id FROM (
    SELECT dipendente_id, evento_id,
      row_number() OVER (PARTITION BY dipendente_id ORDER BY valido_dal DESC, evento_id DESC) AS rn
    FROM e
  ) WHERE rn = 1
)
SELECT last.dipendente_id, dept.reparto, pay.stipendio, hire.data_assunzione,
  coalesce(status.in_forza, true) AS in_forza, last.ultimo_evento_id
FROM last
LEFT JOIN dept USING (dipendente_id) LEFT JOIN pay USING (dipendente_id)
LEFT JOIN hire USING (dipendente_id) LEFT JOIN status USING (dipendente_id)

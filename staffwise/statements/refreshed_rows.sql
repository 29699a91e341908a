-- De-duplicated rows after the events: rows with an id of their own take their
-- employee's state, those of employees who left go, unknown employees are added.
WITH s AS (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM ({survivors}) WHERE copy_rank = 1),
state AS ({employee_state}),
hires AS (
  SELECT f.dipendente_id, f.nome, f.cognome, v.motivo,
    TRY_CAST(regexp_replace(f.eta, '^[{blank}]+|[{blank}]+$', '', 'g') AS DOUBLE) AS age,
    row_number() OVER (PARTITION BY f.dipendente_id ORDER BY f.valido_dal DESC, f.evento_id DESC) AS rn
  FROM ({first_deliveries}) f JOIN ({validate_hire_events}) v USING (evento_id) WHERE f.valido_dal <= TIMESTAMP '{as_of}'
)
SELECT s.riga, s.id, s.nome, s.cognome, s.age, coalesce(t.reparto, s.reparto) AS reparto, coalesce(t.stipendio, s.sal) AS sal,
  coalesce(t.data_assunzione, s.dt) AS dt, 1 AS copy_rank
FROM s LEFT JOIN state t ON s.id = t.dipendente_id AND s.same_id = 1
WHERE coalesce(t.in_forza, true)
UNION ALL
SELECT NULL, t.dipendente_id, h.nome, h.cognome, h.age, t.reparto, t.stipendio, t.data_assunzione, 1
FROM state t JOIN hires h ON h.dipendente_id = t.dipendente_id AND h.rn = 1 AND h.motivo IS NULL
WHERE t.in_forza AND t.dipendente_id NOT IN (SELECT id FROM s WHERE id IS NOT NULL)

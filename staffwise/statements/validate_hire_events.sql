WITH h AS (
  SELECT *, regexp_replace(eta, '^[{blank}]+|[{blank}]+$', '', 'g') AS eta_s
  FROM ({first_deliveries}) WHERE tipo = 'ASSUNZIONE'
),
a AS (
  SELECT *, CASE WHEN regexp_full_match(eta_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(eta_s AS DOUBLE)) THEN TRY_CAST(eta_s AS DOUBLE) END AS age
  FROM h
)
SELECT evento_id, dipendente_id,
  CASE WHEN NOT coalesce(age BETWEEN 16 AND 70, false) THEN 'eta'
       WHEN NOT coalesce(regexp_matches(nome, '[^{blank}]'), false) THEN 'nome'
       WHEN NOT coalesce(regexp_matches(cognome, '[^{blank}]'), false) THEN 'cognome'
       WHEN NOT coalesce(regexp_matches(reparto, '[^{blank}]'), false) THEN 'reparto' END AS motivo,
  coalesce(NOT isnan(stipendio) AND stipendio >= 0, false) AS stipendio_valido
FROM a

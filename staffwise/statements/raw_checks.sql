-- Every raw employee row with the row checks applied, in plain SQL (DuckDB
-- dialect): salary nulled when negative or NaN, hire date parsed and nulled
-- when after {as_of}, age read as a number, and the first failed check.
WITH stripped AS (
  SELECT *,
    regexp_replace(eta, '^[{blank}]+|[{blank}]+$', '', 'g') AS eta_s,
    regexp_replace(data_assunzione, '^[{blank}]+|[{blank}]+$', '', 'g') AS d_s
  FROM dipendenti_grezzi
),
parsed AS (
  SELECT riga, id, nome, cognome, reparto, stipendio AS stipendio_grezzo,
    CASE WHEN NOT isnan(stipendio) AND stipendio >= 0 THEN stipendio END AS sal,
    coalesce(NOT isnan(stipendio) AND stipendio < 0, false) AS negativo,
    CASE WHEN regexp_full_match(eta_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(eta_s AS DOUBLE)) THEN TRY_CAST(eta_s AS DOUBLE) END AS age,
    CASE WHEN regexp_full_match(d_s, '{ts_pattern}')
          AND TRY_CAST(nullif(regexp_extract(d_s, '{ts_pattern}', 4), '') AS INTEGER) IS DISTINCT FROM 24
      THEN try_strptime(
        regexp_extract(d_s, '{ts_pattern}', 1) || '-' ||
        lpad(regexp_extract(d_s, '{ts_pattern}', 2), 2, '0') || '-' ||
        lpad(regexp_extract(d_s, '{ts_pattern}', 3), 2, '0') || ' ' ||
        lpad(coalesce(nullif(regexp_extract(d_s, '{ts_pattern}', 4), ''), '0'), 2, '0') || ':' ||
        lpad(coalesce(nullif(regexp_extract(d_s, '{ts_pattern}', 5), ''), '0'), 2, '0') || ':' ||
        lpad(coalesce(nullif(regexp_extract(d_s, '{ts_pattern}', 6), ''), '0'), 2, '0') || '.' ||
        rpad(coalesce(nullif(substr(regexp_extract(d_s, '{ts_pattern}', 7), 2), ''), '0'), 6, '0'),
        '%Y-%m-%d %H:%M:%S.%f')
    END AS parsed_date
  FROM stripped
)
SELECT *,
  CASE WHEN parsed_date <= TIMESTAMP '{as_of}' THEN parsed_date END AS dt,
  coalesce(parsed_date > TIMESTAMP '{as_of}', false) AS futura,
  CASE
    WHEN NOT coalesce(age BETWEEN 16 AND 70, false) THEN 'eta'
    WHEN NOT coalesce(regexp_matches(nome, '[^{blank}]'), false) THEN 'nome'
    WHEN NOT coalesce(regexp_matches(cognome, '[^{blank}]'), false) THEN 'cognome'
    WHEN NOT coalesce(regexp_matches(reparto, '[^{blank}]'), false) THEN 'reparto'
  END AS motivo
FROM parsed

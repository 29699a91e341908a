WITH d AS (SELECT reparto, count(*) AS righe FROM dipendenti_grezzi WHERE reparto IS NOT NULL GROUP BY reparto),
f AS (
  SELECT reparto, righe,
    lower(trim(regexp_replace(nfc_normalize(reparto), '[{blank}]+', ' ', 'g'))) AS forma_normale
  FROM d
),
k AS (SELECT forma_normale, count(*) AS varianti FROM f WHERE forma_normale <> '' GROUP BY forma_normale HAVING count(*) >= 2)
SELECT f.reparto, f.forma_normale, f.righe::BIGINT AS righe, k.varianti::BIGINT AS varianti
FROM f JOIN k USING (forma_normale)

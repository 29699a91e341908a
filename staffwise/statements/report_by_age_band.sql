WITH bands(fascia_eta, ord) AS (VALUES ('20-30', 0), ('31-40', 1), ('41-50', 2), ('50+', 3)),
agg AS (
  SELECT fascia_eta, count(id) AS n,
    round_even(avg(stipendio) * 100, 0) / 100 AS stipendio_medio,
    round_even(min(stipendio) * 100, 0) / 100 AS stipendio_min,
    round_even(max(stipendio) * 100, 0) / 100 AS stipendio_max,
    CASE WHEN (count(anni_di_servizio)) = 0 THEN NULL ELSE (floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) + CASE WHEN 2 * ((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) * (count(anni_di_servizio))) > (count(anni_di_servizio)) OR (2 * ((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) * (count(anni_di_servizio))) = (count(anni_di_servizio)) AND floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS media_anni_servizio
  FROM ({clean_employees}) WHERE fascia_eta IS NOT NULL GROUP BY fascia_eta
)
SELECT b.fascia_eta, coalesce(a.n, 0)::BIGINT AS numero_dipendenti, a.stipendio_medio, a.stipendio_min,
  a.stipendio_max, a.media_anni_servizio
FROM bands b LEFT JOIN agg a USING (fascia_eta) ORDER BY b.ord

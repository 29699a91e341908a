WITH bands(anzianita, ord) AS (VALUES ('Junior', 0), ('Mid', 1), ('Senior', 2), ('Expert', 3)),
agg AS (
  SELECT anzianita, count(id) AS n,
    round_even(avg(stipendio) * 100, 0) / 100 AS stipendio_medio,
    round_even(min(stipendio) * 100, 0) / 100 AS stipendio_min,
    round_even(max(stipendio) * 100, 0) / 100 AS stipendio_max
  FROM ({clean_employees}) WHERE anzianita IS NOT NULL GROUP BY anzianita
)
SELECT b.anzianita, coalesce(a.n, 0)::BIGINT AS numero_dipendenti, a.stipendio_medio, a.stipendio_min, a.stipendio_max
FROM bands b LEFT JOIN agg a USING (anzianita) ORDER BY b.ord

WITH bands(fascia_stipendio, ord) AS (VALUES ('Basso', 0), ('Medio', 1), ('Alto', 2)),
agg AS (SELECT fascia_stipendio, count(*) AS n FROM ({clean_employees}) GROUP BY fascia_stipendio)
SELECT b.fascia_stipendio, coalesce(a.n, 0)::BIGINT AS numero_dipendenti
FROM bands b LEFT JOIN agg a USING (fascia_stipendio) ORDER BY b.ord

WITH bands(fascia_eta, ord) AS (VALUES ('20-30', 0), ('31-40', 1), ('41-50', 2), ('50+', 3)),
agg AS (SELECT fascia_eta, avg(stipendio) AS stipendio_medio FROM ({clean_employees}) GROUP BY fascia_eta)
SELECT b.fascia_eta, a.stipendio_medio FROM bands b LEFT JOIN agg a USING (fascia_eta) ORDER BY b.ord

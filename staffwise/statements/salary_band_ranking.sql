SELECT fascia_stipendio AS "Fascia Stipendio", count(*)::BIGINT AS "Numero Dipendenti"
FROM ({clean_employees}) WHERE fascia_stipendio IS NOT NULL
GROUP BY fascia_stipendio ORDER BY 2 DESC, 1

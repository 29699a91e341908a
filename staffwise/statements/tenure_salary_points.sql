WITH c AS ({clean_employees}),
codes AS (SELECT reparto, (row_number() OVER (ORDER BY reparto) - 1)::INTEGER AS codice_reparto
          FROM (SELECT DISTINCT reparto FROM c WHERE reparto IS NOT NULL))
SELECT c.riga, c.anni_di_servizio, c.stipendio, c.reparto, codes.codice_reparto
FROM c LEFT JOIN codes ON c.reparto = codes.reparto

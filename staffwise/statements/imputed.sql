-- Survivors with salary and hire date filled: department value first, global
-- fallback second; which step filled each value.
WITH s AS (SELECT * FROM ({survivors}) WHERE copy_rank = 1),
f AS ({fill_values}),
d AS (SELECT * FROM f WHERE NOT globale),
g AS (SELECT * FROM f WHERE globale)
SELECT s.riga, s.id, s.nome, s.cognome, s.reparto, s.age,
  coalesce(s.sal, d.stipendio_medio, g.stipendio_medio) AS stipendio,
  coalesce(s.dt, d.data_mediana, g.data_mediana) AS data_assunzione,
  CASE WHEN s.sal IS NULL AND d.stipendio_medio IS NOT NULL THEN 'reparto'
       WHEN s.sal IS NULL AND g.stipendio_medio IS NOT NULL THEN 'globale' END AS stipendio_riempito,
  CASE WHEN s.dt IS NULL AND d.data_mediana IS NOT NULL THEN 'reparto'
       WHEN s.dt IS NULL AND g.data_mediana IS NOT NULL THEN 'globale' END AS data_riempita
FROM s LEFT JOIN d ON s.reparto = d.reparto CROSS JOIN g

-- Rows that pass every check, ranked within their group of copies (equal on
-- every column but id and riga, null equal to null) by load position.
WITH checked AS ({raw_checks})
SELECT *,
  row_number() OVER (PARTITION BY nome, cognome, reparto, age, sal, dt ORDER BY riga) AS copy_rank,
  count(*) OVER (PARTITION BY nome, cognome, reparto, age, sal, dt) AS copie,
  first_value(riga) OVER (PARTITION BY nome, cognome, reparto, age, sal, dt ORDER BY riga) AS riga_tenuta,
  first_value(id) OVER (PARTITION BY nome, cognome, reparto, age, sal, dt ORDER BY riga) AS id_tenuto
FROM checked WHERE motivo IS NULL

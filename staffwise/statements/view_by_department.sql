SELECT reparto, count(*)::BIGINT AS numero_dipendenti, avg(stipendio) AS stipendio_medio,
  min(stipendio) AS stipendio_min, max(stipendio) AS stipendio_max,
  avg(anni_di_servizio) AS media_anni_servizio, sum(bonus)::BIGINT AS totale_bonus
FROM ({clean_employees}) GROUP BY reparto

SELECT fascia_eta, count(*)::BIGINT AS numero_dipendenti, avg(stipendio) AS stipendio_medio,
  min(stipendio) AS stipendio_min, max(stipendio) AS stipendio_max, avg(anni_di_servizio) AS media_anni_servizio
FROM ({clean_employees}) GROUP BY fascia_eta

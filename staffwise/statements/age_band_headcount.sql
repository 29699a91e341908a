SELECT fascia_eta, count(*)::BIGINT AS numero_dipendenti
FROM ({clean_employees}) WHERE fascia_eta IS NOT NULL GROUP BY fascia_eta ORDER BY fascia_eta

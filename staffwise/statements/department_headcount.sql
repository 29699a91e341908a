SELECT reparto, count(*)::BIGINT AS numero_dipendenti
FROM ({clean_employees}) WHERE reparto IS NOT NULL GROUP BY reparto ORDER BY numero_dipendenti DESC, reparto

SELECT count(*)::BIGINT AS righe,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'dipendenti_grezzi')::INTEGER AS colonne
FROM dipendenti_grezzi

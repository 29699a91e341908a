SELECT count(*)::BIGINT AS numero_righe FROM ({clean_employees})

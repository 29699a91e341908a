SELECT count(*)::BIGINT AS numero_dipendenti FROM ({clean_employees})

SELECT riga, nome, cognome, reparto FROM ({raw_checks}) WHERE motivo IS NULL

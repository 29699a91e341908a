SELECT reparto, min(riga) AS prima_riga, (row_number() OVER (ORDER BY min(riga)) - 1)::BIGINT AS ordine
FROM dipendenti_grezzi GROUP BY reparto ORDER BY ordine

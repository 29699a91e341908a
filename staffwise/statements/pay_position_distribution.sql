SELECT valutazione_stipendio, count(*)::BIGINT AS numero_dipendenti
FROM ({clean_employees}) WHERE valutazione_stipendio IS NOT NULL
GROUP BY valutazione_stipendio ORDER BY numero_dipendenti DESC, valutazione_stipendio

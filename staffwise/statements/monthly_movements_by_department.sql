SELECT CAST(date_trunc('month', valido_dal) AS DATE) AS mese, tipo, reparto,
  count(*)::BIGINT AS numero_eventi, count(DISTINCT dipendente_id)::BIGINT AS dipendenti
FROM ({first_deliveries}) GROUP BY ALL

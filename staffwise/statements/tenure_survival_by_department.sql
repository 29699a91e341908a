WITH e AS (SELECT * FROM ({first_deliveries}) WHERE valido_dal <= TIMESTAMP '{al}'),
hired AS (SELECT dipendente_id, min((valido_dal, evento_id)) AS h, arg_min(evento_id, (valido_dal, evento_id)) AS evento_id FROM e WHERE tipo = 'ASSUNZIONE' GROUP BY 1),
stays AS (
  SELECT i.reparto, (SELECT min(valido_dal) FROM e WHERE e.dipendente_id = hired.dipendente_id AND tipo = 'CESSAZIONE' AND (e.valido_dal, e.evento_id) > h) AS uscita, i.valido_da
  FROM hired JOIN ({employee_history_intervals}) i USING (evento_id)
),
days AS (SELECT reparto, uscita IS NOT NULL AS uscito, (epoch_us(coalesce(uscita, TIMESTAMP '{al}')) - epoch_us(valido_da)) // 86400000000 AS giorni FROM stays),
points AS (SELECT DISTINCT reparto, giorni FROM days WHERE uscito UNION SELECT DISTINCT reparto, 0 FROM days),
counts AS (
  SELECT p.reparto, p.giorni, count(*) AS a_rischio, count(*) FILTER (WHERE d.giorni = p.giorni AND uscito) AS usciti
  FROM points p JOIN days d ON p.reparto IS NOT DISTINCT FROM d.reparto AND d.giorni >= p.giorni GROUP BY ALL
)
SELECT reparto, giorni::BIGINT AS giorni, a_rischio, usciti, product(1 - usciti / a_rischio) OVER (PARTITION BY reparto ORDER BY giorni) AS permanenza FROM counts

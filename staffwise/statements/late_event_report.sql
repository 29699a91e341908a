WITH firsts AS ({first_deliveries}),
all_days AS (SELECT CAST(ricevuto_il AS DATE) AS giorno, count(*) AS consegne FROM movimenti_personale GROUP BY 1),
first_days AS (
  SELECT CAST(ricevuto_il AS DATE) AS giorno, count(*) AS n,
    count(*) FILTER (WHERE epoch_us(ricevuto_il) - epoch_us(valido_dal) > 48 * 3600000000) AS in_ritardo,
    count(*) FILTER (WHERE ricevuto_il < valido_dal) AS anticipati,
    max(epoch_us(ricevuto_il) - epoch_us(valido_dal)) / 3600000000.0 AS ritardo_massimo_ore
  FROM firsts GROUP BY 1
)
SELECT a.giorno, a.consegne::BIGINT AS consegne, (a.consegne - coalesce(f.n, 0))::BIGINT AS ripetute,
  coalesce(f.in_ritardo, 0)::BIGINT AS in_ritardo, coalesce(f.anticipati, 0)::BIGINT AS anticipati,
  CAST(f.ritardo_massimo_ore AS DOUBLE) AS ritardo_massimo_ore
FROM all_days a LEFT JOIN first_days f USING (giorno)

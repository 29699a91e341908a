-- Headcount, cleaning counters and the five report tables in long form.
WITH c AS MATERIALIZED ({clean_employees}),
audit AS ({cleaning_audit}),
dep AS (
  SELECT reparto, count(id)::DOUBLE AS numero_dipendenti,
    round_even(avg(stipendio) * 100, 0) / 100 AS stipendio_medio,
    round_even(min(stipendio) * 100, 0) / 100 AS stipendio_min,
    round_even(max(stipendio) * 100, 0) / 100 AS stipendio_max,
    CASE WHEN (count(eta)) = 0 THEN NULL ELSE (floor((sum(eta) * 100) / (count(eta))) + CASE WHEN 2 * ((sum(eta) * 100) - floor((sum(eta) * 100) / (count(eta))) * (count(eta))) > (count(eta)) OR (2 * ((sum(eta) * 100) - floor((sum(eta) * 100) / (count(eta))) * (count(eta))) = (count(eta)) AND floor((sum(eta) * 100) / (count(eta))) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS eta_media,
    CASE WHEN (count(anni_di_servizio)) = 0 THEN NULL ELSE (floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) + CASE WHEN 2 * ((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) * (count(anni_di_servizio))) > (count(anni_di_servizio)) OR (2 * ((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) * (count(anni_di_servizio))) = (count(anni_di_servizio)) AND floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS media_anni_servizio,
    sum(bonus)::DOUBLE AS totale_bonus
  FROM c GROUP BY reparto
),
age_bands(fascia_eta) AS (VALUES ('20-30'), ('31-40'), ('41-50'), ('50+')),
age AS (
  SELECT b.fascia_eta, count(c.id)::DOUBLE AS numero_dipendenti,
    round_even(avg(c.stipendio) * 100, 0) / 100 AS stipendio_medio,
    round_even(min(c.stipendio) * 100, 0) / 100 AS stipendio_min,
    round_even(max(c.stipendio) * 100, 0) / 100 AS stipendio_max,
    CASE WHEN (count(c.anni_di_servizio)) = 0 THEN NULL ELSE (floor((sum(CAST(round_even(c.anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(c.anni_di_servizio))) + CASE WHEN 2 * ((sum(CAST(round_even(c.anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(c.anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(c.anni_di_servizio))) * (count(c.anni_di_servizio))) > (count(c.anni_di_servizio)) OR (2 * ((sum(CAST(round_even(c.anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(c.anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(c.anni_di_servizio))) * (count(c.anni_di_servizio))) = (count(c.anni_di_servizio)) AND floor((sum(CAST(round_even(c.anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(c.anni_di_servizio))) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS media_anni_servizio
  FROM age_bands b LEFT JOIN c ON c.fascia_eta = b.fascia_eta GROUP BY b.fascia_eta
),
sen_bands(anzianita) AS (VALUES ('Junior'), ('Mid'), ('Senior'), ('Expert')),
sen AS (
  SELECT b.anzianita, count(c.id)::DOUBLE AS numero_dipendenti,
    round_even(avg(c.stipendio) * 100, 0) / 100 AS stipendio_medio,
    round_even(min(c.stipendio) * 100, 0) / 100 AS stipendio_min,
    round_even(max(c.stipendio) * 100, 0) / 100 AS stipendio_max
  FROM sen_bands b LEFT JOIN c ON c.anzianita = b.anzianita GROUP BY b.anzianita
),
sal_bands(fascia_stipendio) AS (VALUES ('Basso'), ('Medio'), ('Alto')),
sal AS (
  SELECT b.fascia_stipendio, count(c.riga)::DOUBLE AS n
  FROM sal_bands b LEFT JOIN c ON c.fascia_stipendio = b.fascia_stipendio GROUP BY b.fascia_stipendio
),
pay AS (SELECT valutazione_stipendio, count(*)::DOUBLE AS n FROM c GROUP BY valutazione_stipendio)
SELECT 'totale' AS section, NULL::VARCHAR AS chiave, 'numero_dipendenti' AS metrica, count(*)::DOUBLE AS valore FROM c
UNION ALL SELECT 'pulizia', NULL, metrica, valore::DOUBLE FROM (UNPIVOT audit ON COLUMNS(*) INTO NAME metrica VALUE valore)
UNION ALL SELECT 'reparto_stats', reparto, metrica, valore FROM dep UNPIVOT INCLUDE NULLS (valore FOR metrica IN
  (numero_dipendenti, stipendio_medio, stipendio_min, stipendio_max, eta_media, media_anni_servizio, totale_bonus))
UNION ALL SELECT 'eta_stats', fascia_eta, metrica, valore FROM age UNPIVOT INCLUDE NULLS (valore FOR metrica IN
  (numero_dipendenti, stipendio_medio, stipendio_min, stipendio_max, media_anni_servizio))
UNION ALL SELECT 'anzianita_stats', anzianita, metrica, valore FROM sen UNPIVOT INCLUDE NULLS (valore FOR metrica IN
  (numero_dipendenti, stipendio_medio, stipendio_min, stipendio_max))
UNION ALL SELECT 'stipendio_distribution', fascia_stipendio, 'numero_dipendenti', n FROM sal
UNION ALL SELECT 'valutazione_distribution', valutazione_stipendio, 'numero_dipendenti', n FROM pay

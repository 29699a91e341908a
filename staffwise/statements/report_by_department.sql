-- Means of tenure (one decimal) and age (whole) are rounded half to even exactly, in integers.
SELECT reparto, count(id)::BIGINT AS numero_dipendenti,
  round_even(avg(stipendio) * 100, 0) / 100 AS stipendio_medio,
  round_even(min(stipendio) * 100, 0) / 100 AS stipendio_min,
  round_even(max(stipendio) * 100, 0) / 100 AS stipendio_max,
  CASE WHEN (count(eta)) = 0 THEN NULL ELSE (floor((sum(eta) * 100) / (count(eta))) + CASE WHEN 2 * ((sum(eta) * 100) - floor((sum(eta) * 100) / (count(eta))) * (count(eta))) > (count(eta)) OR (2 * ((sum(eta) * 100) - floor((sum(eta) * 100) / (count(eta))) * (count(eta))) = (count(eta)) AND floor((sum(eta) * 100) / (count(eta))) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS eta_media,
  CASE WHEN (count(anni_di_servizio)) = 0 THEN NULL ELSE (floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) + CASE WHEN 2 * ((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) * (count(anni_di_servizio))) > (count(anni_di_servizio)) OR (2 * ((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) - floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) * (count(anni_di_servizio))) = (count(anni_di_servizio)) AND floor((sum(CAST(round_even(anni_di_servizio * 10, 0) AS BIGINT)) * 10) / (count(anni_di_servizio))) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS media_anni_servizio,
  sum(bonus)::BIGINT AS totale_bonus
FROM ({clean_employees}) GROUP BY reparto ORDER BY reparto

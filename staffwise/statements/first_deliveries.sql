-- One row per event id: the delivery with the smallest arrival time (shared step).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY evento_id ORDER BY ricevuto_il) AS rn,
    count(*) OVER (PARTITION BY evento_id) AS consegne
  FROM movimenti_personale
) WHERE rn = 1

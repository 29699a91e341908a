SELECT min(age) AS eta_min, max(age) AS eta_max,
  min(stipendio_grezzo) FILTER (WHERE NOT isnan(stipendio_grezzo)) AS stipendio_min,
  max(stipendio_grezzo) FILTER (WHERE NOT isnan(stipendio_grezzo)) AS stipendio_max
FROM ({raw_checks})

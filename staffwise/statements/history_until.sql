-- History intervals cut at {al} (shared step).
SELECT * REPLACE (least(coalesce(valido_a, TIMESTAMP '{al}'), TIMESTAMP '{al}') AS valido_a)
FROM ({employee_history_intervals}) WHERE valido_da <= TIMESTAMP '{al}'

WITH c AS ({raw_checks}), s AS ({survivors})
SELECT
  (SELECT count(*) FROM c)::BIGINT AS initial_rows,
  (SELECT count(*) FROM s WHERE copy_rank = 1)::BIGINT AS rows_after_validation_and_cleaning,
  (SELECT count(*) FROM c WHERE negativo)::BIGINT AS negative_salaries_handled,
  (SELECT count(*) FROM c WHERE futura)::BIGINT AS future_hire_dates_handled,
  (SELECT count(*) FROM c WHERE motivo = 'eta')::BIGINT AS invalid_ages_removed,
  (SELECT count(*) FROM c WHERE motivo = 'nome')::BIGINT AS invalid_names_removed,
  (SELECT count(*) FROM c WHERE motivo = 'cognome')::BIGINT AS invalid_surnames_removed,
  (SELECT count(*) FROM c WHERE motivo = 'reparto')::BIGINT AS invalid_departments_removed,
  (SELECT count(*) FROM s WHERE copy_rank = 1 AND sal IS NULL)::BIGINT AS missing_stipendio_imputed_total,
  (SELECT count(*) FROM s WHERE copy_rank = 1 AND dt IS NULL)::BIGINT AS missing_data_assunzione_imputed_total,
  (SELECT count(*) FROM s WHERE copy_rank > 1)::BIGINT AS duplicati_rimossi

"""DataFrame operators: row checks, de-duplication, quantiles, imputation, derived columns, summaries, profiling, events."""

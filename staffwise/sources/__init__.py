"""Reading staged tables and CSV exports; the catalog table, its views and ad-hoc SQL."""

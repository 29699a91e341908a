"""Column expressions: number and date parsing, blank-text tests, rounding, bands and tiers."""

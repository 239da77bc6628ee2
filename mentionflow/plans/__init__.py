"""Jobs of (spark, folder) returning DataFrames, each with a DuckDB restatement."""

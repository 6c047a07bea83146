"""Reports over curated incidents, each a lazy DataFrame plan.

Report functions take DataFrames (the curated incidents and any lookup
tables) and return a DataFrame with the report's columns. Several modules
also carry the same report as SQL text that DuckDB runs over the raw tables
registered as views; the tests compare the two.
"""

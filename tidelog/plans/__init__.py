"""Jobs with saved progress, ready-made queries over a folder of topic tables,
and reference SQL (DuckDB) for testing those queries."""

"""Ready-made queries. Each takes a session and the folder of input tables, and returns a DataFrame.

They are whole jobs, so each applies `rainloom.session.tune` to the session first.
The `*_sql` modules state the same results in DuckDB's SQL, and the tests compare the two.
"""

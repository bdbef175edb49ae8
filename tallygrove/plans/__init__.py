"""Jobs and named queries, composed from sources, operators and models.

A *named query* is a function of ``(spark, data_dir)`` that returns a DataFrame. If it can be expressed in SQL, the
adjacent ``sql`` directory has an equivalent DuckDB query of the same name, and the tests compare the two results.
"""

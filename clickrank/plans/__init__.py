"""Predefined queries over a folder of stored tables.

Every public function here takes ``(spark, data_folder)`` and returns a DataFrame. Where the result can be expressed in
plain SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""

"""End-to-end jobs over a folder of the agency's tables.

Every public function here takes ``(spark, data_dir)`` and returns a lazy
DataFrame (jobs that store tables write first and return the stored rows
read back). ``*_SQL`` constants state the same results in plain SQL over
tables named as in the folder; the test suite runs them on DuckDB and
compares.
"""

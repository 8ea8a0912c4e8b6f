"""End-to-end jobs: each reads a folder of tables and returns a result DataFrame.

Every job function has the signature ``job(spark, tables_dir) -> DataFrame``.
Where the result can be stated in SQL, an equivalent query over the same tables
(registered as views under their table names) sits beside the job as a
``*_SQL`` constant; the tests run it in DuckDB and compare.
"""

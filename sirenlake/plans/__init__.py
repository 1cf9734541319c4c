"""Analyses over the dispatch tables.

Each module holds DataFrame-level functions (``calls -> DataFrame``) and, for
each named analysis, an entry ``name(spark, tables_dir)`` that reads the
stored tables and applies the function with its standard parameters.  Where
a result can be stated in SQL, a DuckDB query over the same tables sits
beside it as a constant ending in ``_SQL``; the tests compare the two.
"""

"""Jobs over the bank campaign tables, each a function of ``(spark, tables_dir)``
returning a DataFrame; DuckDB statements of their results sit beside them as
``*_SQL`` constants."""

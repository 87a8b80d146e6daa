"""Jobs over the start-up ecosystem tables, each a function of
``(spark, tables_dir)`` returning a lazy DataFrame."""

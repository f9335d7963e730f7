"""Jobs: each reads its input tables from a folder and runs one piece of the
pipeline or one report.  Functions named like the reports take
``(spark, tables_dir)`` and return the result DataFrame."""

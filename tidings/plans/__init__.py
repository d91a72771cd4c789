"""Query jobs: each reads the stored tables from a folder and composes operators.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

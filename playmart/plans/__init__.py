"""Tables, reports and analytics built from the catalog and the activity log.

Functions named after a table or report take ``(spark, root)``, where ``root`` is
the folder holding the input Parquet tables, and return a DataFrame. The
DataFrame-level builders they call take and return DataFrames.
"""

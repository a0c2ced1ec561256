"""Jobs: read a folder of Parquet tables, run operators, write results.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns its
result DataFrame.  Jobs with a write step stage their output in a fresh
folder under the session's shared work folder and return the table read back.
"""

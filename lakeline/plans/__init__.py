"""Jobs: read inputs from a tables folder, run operators, write results.

Each public job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per input name, and returns a DataFrame. Jobs that persist
results write them under a fresh run folder in the shared checkpoint folder
(see ``lakeline.session``) and return what they wrote.
"""

"""Batch jobs: loads of the hourly fact, reports and checks over the tables.

Every ``run_*`` function takes a SparkSession and the folder holding the
tables (``<data_dir>/<name>.parquet``) and returns a DataFrame. Jobs that write
put their output in a fresh folder under the session's checkpoint directory.
"""

"""Entry points that run the library's jobs with default settings, given a Spark session and a data folder.

The data folder contains the tables defined in :mod:`lectern.sources.tables` as ``NAME.parquet``. Queries that write
output use a new folder under ``spark.checkpoint.dir`` unless an ``output`` path is given.
"""

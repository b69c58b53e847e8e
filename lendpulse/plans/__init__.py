"""Named jobs: ``job(spark, data_dir, **parameters) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (one Parquet file or
folder per table, named after the table) and returns its result lazily.
Jobs that store tables write them below the session's shared folder and
return what they stored.
"""

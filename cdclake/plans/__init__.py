"""Named jobs. Each is a function of ``(spark, data_dir)`` returning a
DataFrame; ``data_dir`` holds the input tables as ``<name>.parquet``."""

"""Whole jobs over a folder of input tables.

Every public function here takes ``(spark, data_dir, ...)``, reads the raw tables it
needs from ``data_dir`` (``<name>.parquet``), writes the tables its job produces under
the session's checkpoint folder and returns the job's result as a DataFrame.
"""

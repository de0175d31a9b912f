"""Whole jobs over a folder of tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables it needs from ``data_dir`` and returns its result lazily.
Jobs that write (sinks, models, checkpoints) do so under a fresh folder in
the cluster's shared checkpoint folder (see ``txnrisk.session``).
"""

"""Card-transaction fraud analytics on Spark.

The package turns raw card-payment drops into a cleaned feature table,
trains and scores fraud classifiers with MLlib, and reports fraud rates
and data quality, in batch and with Structured Streaming.

Layout:

* ``functions``  Column-to-Column building blocks (parsing, calendar, flags).
* ``operators``  DataFrame-to-DataFrame table operators.
* ``sources``    readers and writers (CSV, partitioned Parquet, JSON documents).
* ``models``     classifier training, exact AUC, model persistence.
* ``plans``      whole jobs over a folder of tables, each ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"

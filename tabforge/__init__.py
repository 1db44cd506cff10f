"""tabforge: tabular feature preparation, classification and model evaluation on Spark.

The package turns raw road-accident records, labelled network-connection text
lines and saved classifier run reports into clean tables, numeric training
tables, fitted ``pyspark.ml`` models and evaluation tables.  Everything is
expressed with the DataFrame API so Catalyst plans it and the work scales out
with the cluster.

Layout:

* ``tabforge.sources``   -- readers and writers for the three raw inputs and CSV hand-over files.
* ``tabforge.functions`` -- Column expressions (calendar parts, keyword flags, label codes, ...).
* ``tabforge.operators`` -- DataFrame-to-DataFrame operators (profiling, imputation, curves, models).
* ``tabforge.plans``     -- named queries and whole jobs, each taking ``(spark, tables_dir)``.
* ``tabforge.streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"

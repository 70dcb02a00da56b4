"""clinicflow: layered (bronze, silver, gold) batch analytics for hospital operations on Spark.

The library lands raw hospital feeds with lineage columns, cleans them into typed and
deduplicated silver tables, publishes KPI marts, and gates each layer with data-quality
checks. Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins; only sinks, gates and runners trigger Spark jobs.
"""

__version__ = "0.1.0"

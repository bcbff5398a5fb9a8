"""segue: playlist analytics and playlist continuation on Apache Spark.

The package is organised by layer:

* ``sources``   readers with declared schemas, JSON line ingest, checksums, sinks
* ``functions`` column expressions (title cleaning, list helpers, min-hash)
* ``operators`` DataFrame-to-DataFrame building blocks (vocabularies, search,
                votes, backfill, profiling, evaluation)
* ``plans``     end-to-end jobs that read a table folder and return a DataFrame
* ``streaming`` Structured Streaming versions of the delivery jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""bioscope: bioactivity release processing and exploration on Apache Spark.

The library folds a normalised bioactivity release (measurements, assays,
molecules, papers and targets) into five typed entity collections, stages,
validates, loads and exports them, analyses their free text into terms and
computes the data behind exploration dashboards.

Sub-packages:

* ``sources``   reading release tables, staging JSON lines, loading and
                exporting collections, bulk-action envelopes, database dumps.
* ``functions`` column-level helpers: schema coercion, text analysis,
                flags, splits, dates and links.
* ``operators`` DataFrame-to-DataFrame building blocks: denormalising joins
                and roll-ups, dashboard aggregations, keyed loads, graphs.
* ``plans``     the entity builds, release runs, dashboards and reports.
* ``streaming`` Structured Streaming ingestion of activity deliveries.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

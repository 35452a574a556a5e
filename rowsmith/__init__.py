"""rowsmith: batch analytics over raw record files and sparse documents, on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  column expressions (log parsing, literal splits, exact means)
* ``sources``    readers for tables, delimited text, logs, fixed-width and key/value files
* ``sinks``      writers for tab-separated text, SequenceFiles, clustered and replaced tables
* ``operators``  reusable relational operators (keyed summaries, histograms, ranking,
                 skew-split ordering, document changes, user functions)
* ``plans``      the jobs over the shop's log, price, rating and document tables
* ``streaming``  incremental versions of the log and rating jobs
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

"""stagehand: ingestion, staging, profiling and data-quality checks on Spark.

Every public function takes and returns lazy DataFrames; the heavy work runs
as Spark jobs (scans, aggregates, joins, windows and streaming state).
"""

__version__ = "0.1.0"

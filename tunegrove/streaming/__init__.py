"""Streaming jobs. Each takes a SparkSession and an input directory, and returns its result table.

A job processes all available data and then stops. Rerunning it with the same ``output`` resumes
from the last committed batch with exactly-once semantics, whether the previous run finished or was
interrupted. Downstream consumers read the results through ``tables.LiveTables``.
Only ``plot_predictions`` is a plain Parquet directory.

By default, a job streams from the input directory. To use another source, pass ``arrivals``: any
streaming DataFrame with the same columns as that input.
"""

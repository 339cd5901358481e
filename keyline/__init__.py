"""keyline: keyed event-stream jobs on Spark.

Ingest topic dumps, mask and route records, keep latest-value tables, join
streams by time, count over tumbling, hopping and session windows, and keep
per-key state such as running totals, moving averages and device twins.
"""

"""eventsieve: event data quality and analytics on Spark.

Parses raw JSON page events from a partitioned log, runs them through ordered
quality gates, routes rejects to a dead-letter log with a reason, counts
events and exact distinct users per event-time window, keeps a versioned
aggregate table with time travel and maintenance, and reports reject rates,
consumer lag and pipeline health. Everything is DataFrames, Spark SQL and
Structured Streaming.

Layout:
    sources/    table readers, the log stream source and the table writers
    functions/  payload parsing and shared column expressions
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete jobs of (spark, base_dir) over the stored tables
    streaming/  the streaming jobs
"""

"""postlens: Spark-native analytics for public social posts.

The package turns raw feed statuses and topic messages into a post archive,
derives batch and event-time window reports from that archive, and trains,
evaluates and applies a TF-IDF sentiment classifier. Every operator is a
DataFrame-to-DataFrame function, so the same code runs on batch tables and on
Structured Streaming inputs.

Sub-packages:

* ``sources``   -- readers and writers (parquet, JSON lines, CSV, JDBC, topic streams)
* ``functions`` -- column expressions (HTML to text, ISO time parsing, text length)
* ``operators`` -- ingestion, report, window and sentiment operators
* ``streaming`` -- idempotent micro-batch sinks and the long-running stream jobs
* ``plans``     -- end-to-end jobs over a folder of tables, one per report or job
"""

__version__ = "0.1.0"

"""runnel: message-stream analytics on Spark.

Composable ``DataFrame -> DataFrame`` building blocks for text event streams
and the topic archives they come from: decoding and upper-casing messages,
ordered concatenation over tumbling windows, duplicate-free run patterns over
event sequences, and offset bookkeeping for consumers of partitioned topics.
The same functions serve batch DataFrames and Structured Streaming jobs.
"""

__version__ = "0.1.0"

"""Declared schemas of every table the lake reads or writes.

Readers always pass one of these, so a batch never depends on schema inference
(which fails on an empty directory and reorders columns by name).
"""

from pyspark.sql import types as T

RECORD_COLUMNS = ("timestamp", "ip", "agent")

# A parsed log record, as the landing, compacted and transactional tables hold it.
RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RECORD_COLUMNS]
)

# A log table partitioned by the UTC day of its records.
DATED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("day", T.StringType(), True)])

# The columns a message-topic source delivers (the Kafka source's layout).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One row per file of the landing directory, with the sink batch that wrote it.
LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("committed", T.BooleanType(), False),
    ]
)

# The log of landing files a file-consuming query (compaction, lake append) took.
CONSUMED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("file_modified", T.TimestampType(), False),
        T.StructField("consumed_at", T.TimestampType(), False),
    ]
)

# One row per query, micro-batch and topic partition of a streaming offset log.
OFFSET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("start_offset", T.LongType(), False),
        T.StructField("end_offset", T.LongType(), False),
        T.StructField("committed", T.BooleanType(), False),
        T.StructField("written_at", T.TimestampType(), False),
    ]
)

# A batch metric table: one count per metric and key value.
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)


def windowed_metric_schema(key: str) -> T.StructType:
    """Schema of a windowed count table keyed by ``key``."""
    return T.StructType(
        [
            T.StructField("window_start", T.TimestampType(), True),
            T.StructField("window_end", T.TimestampType(), True),
            T.StructField(key, T.StringType(), True),
            T.StructField("count", T.LongType(), False),
        ]
    )

"""Fixed record layouts used across the jobs."""

from pyspark.sql import types as T

TICKET_FIELDS = ("ticket_id", "customer", "subject", "body", "category", "created_at")

TICKET_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in TICKET_FIELDS])

# Allowed ticket classes of the ticket contract and the Silver quality check.
TICKET_CATEGORIES = ("account", "billing", "technical", "other")

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Landing and Bronze rows: message coordinates plus the six ticket fields.
LANDING_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + list(TICKET_SCHEMA.fields)
)

# Landing files also keep when the message was sent, in microseconds since 1970.
MESSAGE_TIME = "message_time"
LANDING_FILE_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField(MESSAGE_TIME, T.LongType())])

# Bronze rows: landing rows plus the message timestamp (null when unknown).
BRONZE_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("timestamp", T.TimestampType())]
    + list(TICKET_SCHEMA.fields)
)

GOLD_FIELDS = ("ticket_id", "customer", "category", "document_text", "created_at")
GOLD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in GOLD_FIELDS])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

RUN_EVENT_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("producer", T.StringType()),
])

# The five refresh stages, in run order.
STAGES = ("kafka_ingest", "bronze_ingest", "silver_merge", "gold_merge", "vector_index_build")

EXPORT_COLUMNS = (
    "ticket_id", "customer_name", "customer_email", "product", "category",
    "issue_description", "resolution_notes", "priority", "status", "channel",
    "region", "ticket_created_date", "ticket_resolved_date",
)

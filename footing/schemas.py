"""Explicit schemas for the inputs and their JSON payloads. No schema is inferred at run time."""

# A topic record. Rows with equal POSITION_COLUMNS are duplicate deliveries of the same record.
RECORD_SCHEMA = (
    "record_key binary, record_value binary, topic string, partition_no bigint, "
    "record_offset bigint, record_time timestamp, time_type int"
)
POSITION_COLUMNS = ("partition_no", "record_offset")

# The order in which writes are applied, regardless of arrival order.
FEED_ORDER_COLUMNS = ("record_time", *POSITION_COLUMNS)

# The payload of the score feed.
SCORE_EVENT_SCHEMA = "customer string, score float, riskDate string"

# The payload of the change feed: the subset of fields the jobs read, and the full envelope.
SET_ENTRIES_SCHEMA = "array<struct<element string, score float>>"
ENVELOPE_SCHEMA = f"key string, zSetEntries {SET_ENTRIES_SCHEMA}"
FULL_ENVELOPE_SCHEMA = (
    "key string, value string, expiredType string, expiredValue bigint, "
    f"existType string, ch boolean, incr boolean, zSetEntries {SET_ENTRIES_SCHEMA}"
)

# The sorted set that stores customers, and the JSON schema of its members.
CUSTOMER_SET_NAME = "Customer"
PROFILE_SCHEMA = "customerName string, email string, phone string, birthDay string"
PROFILE_FIELDS = ("customerName", "email", "phone", "birthDay")

# Input to the live graph: a key-value record whose JSON value has four string fields.
KEY_VALUE_SCHEMA = "key string, value string"
GRAPH_POINT_SCHEMA = "customer string, score string, email string, birthYear string"

ARRIVALS_SCHEMA = "partition_no bigint, record_offset bigint, arrived_at timestamp"
SET_SNAPSHOT_SCHEMA = "set_name string, member_text string, member_score double"
STEP_TESTS_SCHEMA = (
    "test_id bigint, customer string, assessor_id bigint, started_at timestamp, "
    "stopped_at timestamp, step_ms array<int>"
)
READER_OFFSETS_SCHEMA = "job_name string, topic string, partition_no bigint, next_offset bigint, saved_at timestamp"

"""Declared schemas of the two landed event formats.

The field lists are the record layouts the producers write; their order
matters because the record hash of an activity event covers them in order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 fields of an activity event, in producer order.  Every field is text
# except event_time, which is epoch milliseconds.
ACTIVITY_FIELDS = [
    "version", "verb", "app", "course", "course_type", "experimental_group",
    "has_org_email", "server_code", "app_context", "event_time",
    "timezone_offset", "trial_user", "user", "role", "user_agent",
    "web_platform", "online", "indirect_object_child_type",
    "indirect_object_grandchild_type", "indirect_object_id",
    "indirect_object_type", "object_child_type", "object_grandchild_type",
    "object_id", "object_type", "prepositional_object_child_type",
    "prepositional_object_grandchild_type", "prepositional_object_id",
    "prepositional_object_type", "subject_child_type",
    "subject_grandchild_type", "subject_id", "subject_type", "org", "plan",
    "session_id", "is_impersonating", "browser_fingerprint", "extras",
    "data_namespace", "section_name",
]

# Columns the load appends after the 41 fields.
DATE_COLUMNS = ["_partitionByDate", "_partitionByYear", "_partitionByMonth", "_partitionByDay"]
PARTITION_COLUMNS = ["_partitionByYear", "_partitionByMonth", "_partitionByDay"]
HASH_COLUMN = "_recordHash"
INGEST_TIME_COLUMN = "_ingestDatatime"
SOURCE_COLUMN = "_sourceFile"
#: The text of a line in which parsing lost something, kept in the lake beside the 48 columns.
CORRUPT_COLUMN = "_corruptRecord"


def activity_schema() -> T.StructType:
    return T.StructType([
        T.StructField(f, T.LongType() if f == "event_time" else T.StringType(), True)
        for f in ACTIVITY_FIELDS
    ])


def lake_schema() -> T.StructType:
    """Schema of a loaded activity row (the 41 fields with event_time as text)."""
    fields = [T.StructField(f, T.StringType(), True) for f in ACTIVITY_FIELDS]
    fields += [T.StructField(c, T.StringType(), True) for c in DATE_COLUMNS]
    fields += [
        T.StructField(HASH_COLUMN, T.StringType(), True),
        T.StructField(INGEST_TIME_COLUMN, T.TimestampType(), True),
        T.StructField(SOURCE_COLUMN, T.StringType(), True),
    ]
    return T.StructType(fields)


# The 55 fields of an export event with their declared types; all others are text.
EXPORT_FIELDS = [
    "insert_id", "insert_key", "schema", "adid", "attribution_ids",
    "source_event_type", "analytics_id", "app", "city", "client_event_time",
    "client_upload_time", "country", "data", "data_type", "device_brand",
    "device_carrier", "device_family", "device_id", "device_manufacturer",
    "device_model", "device_type", "dma", "event_id", "event_properties",
    "event_time", "event_type", "global_user_properties", "group_properties",
    "groups", "idfa", "ip_address", "is_attribution_event", "language",
    "library", "location_lat", "location_lng", "os_name", "os_version",
    "partner_id", "paying", "plan", "platform", "processed_time", "region",
    "sample_rate", "server_received_time", "server_upload_time", "session_id",
    "source_id", "start_version", "user_creation_time", "user_id",
    "user_properties", "uuid", "version_name",
]
EXPORT_TYPES = {
    "analytics_id": T.LongType(),
    "app": T.IntegerType(),
    "event_id": T.LongType(),
    "location_lat": T.DoubleType(),
    "location_lng": T.DoubleType(),
    "session_id": T.LongType(),
}


def export_schema() -> T.StructType:
    return T.StructType([
        T.StructField(f, EXPORT_TYPES.get(f, T.StringType()), True) for f in EXPORT_FIELDS
    ])

"""Input schemas. All timestamps are timezone-naive (TIMESTAMP_NTZ)."""

from pyspark.sql import types
from pyspark.sql.types import DataType, StructField, StructType

TEXT = types.StringType()
NUMBER = types.DoubleType()
COUNT = types.LongType()
TIME = types.TimestampNTZType()
DATE = types.DateType()
VARIANT = types.VariantType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


READING = build_schema(
    sensor_id=TEXT, metric_name=TEXT, metric_value=NUMBER, ingestion_timestamp=TIME
)
SILVER_READING = StructType(
    [*build_schema(partition_id=COUNT, message_offset=COUNT), *READING]
)
WIDE_ROW = build_schema(
    sensor_id=TEXT,
    temperature=NUMBER,
    vibration=NUMBER,
    pressure=NUMBER,
    reading_time=TEXT,
)
DELIVERY = build_schema(file_name=TEXT, arrived_at=TIME, content=TEXT)

MESSAGE = build_schema(
    partition_id=COUNT,
    message_offset=COUNT,
    create_time=TIME,
    message_key=TEXT,
    payload=TEXT,
)
STAGED_READING = build_schema(READING, metadata_filename=TEXT, load_timestamp=TIME)
BATCH_FILE_ROW = build_schema(WIDE_ROW, processed_at=TIME)
WIDE_READING = build_schema(BATCH_FILE_ROW, file_name=TEXT)
MASTER = build_schema(
    sensor_id=TEXT, metric_name=TEXT, metric_value=NUMBER, last_updated_at=TIME
)
HISTORY = build_schema(READING, valid_from=TIME, valid_to=TIME)
DOCUMENT_SENSOR = build_schema(
    sensor_id=TEXT,
    metric_name=TEXT,
    metric_value=NUMBER,
    source_timestamp=TIME,
    load_timestamp=TIME,
)

# Unique key of a message within a topic. Deliveries with the same key are duplicates.
MESSAGE_ID_COLUMNS = ("partition_id", "message_offset")
# The three measure columns of a wide row.
MEASURE_COLUMNS = ("temperature", "vibration", "pressure")

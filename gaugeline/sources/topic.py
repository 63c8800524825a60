"""Read the sensor topic as a streaming DataFrame of messages, from Kafka or from a Parquet recording."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lpad, spark_partition_id, unix_micros
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.functions.times import date_of, from_epoch_micros
from gaugeline.session import session_settings
from gaugeline.storage.folders import Folder, Location, escape_glob
from gaugeline.storage.scratch import create_scratch_folder

DEFAULT_TOPIC = "sensor_stream"
# Size limits per micro-batch. A larger backlog is processed over multiple micro-batches.
BATCH_MESSAGES, BATCH_BYTES = 4_000_000, 256 << 20
# Approximate messages per file in a replay batch, so that writing and decoding run in parallel.
FILE_MESSAGES = 100_000
# With one open writer per replay batch, a task only buffers and sorts its messages if it sees more batches than this.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema, with timestamps in UTC."""
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("message_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("create_time"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, **options: str
) -> DataFrame:
    """Subscribe to a topic from the earliest offsets, splitting high-volume partitions across tasks.

    Requires the `spark-sql-kafka-0-10` package.
    """
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(BATCH_MESSAGES),
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**defaults | options).load()
    )


def read_recorded_stream(
    spark: SparkSession, location: Location, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream messages from a Parquet file, or from a directory that receives new Parquet files.

    Each micro-batch reads whole files up to `batch_bytes`, and always at least one file.
    """
    parent, _, name = Folder.at(spark, location).uri.rpartition("/")
    if not Folder.at(spark, parent).has(name):
        raise FileNotFoundError(f"There is no recording at {parent}/{name}")
    # The file source rejects a single-file path but accepts a glob, even one that matches one file or none.
    pattern = f"{escape_glob(parent)}/{{{escape_glob(name)}}}"
    limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schemas.MESSAGE)
        .options(recursiveFileLookup=True, **limit_options)
        .parquet(pattern)
    )


class Replay:
    """Replays recorded messages to `stream` in batches ordered by `batch_key`, regardless of source file layout."""

    def __init__(self, messages: DataFrame, batch_key: Column):
        spark = messages.sparkSession
        scratch_dir = create_scratch_folder(spark, "replay")
        self._pending = scratch_dir / "pending"
        self._released = (scratch_dir / "released").create()
        with session_settings(spark, CONCURRENT_WRITERS_CONF):
            writer = messages.withColumn("turn", batch_key).write.option(
                "maxRecordsPerFile", FILE_MESSAGES
            )
            writer.partitionBy("turn").parquet(self._pending.uri)
        self.stream = read_recorded_stream(spark, self._released, batch_bytes=None)

    @classmethod
    def by_day(cls, messages: DataFrame) -> "Replay":
        """Create a replay with one batch per `create_time` date."""
        return cls(messages, date_of("create_time"))

    @classmethod
    def in_sending_order(
        cls, messages: DataFrame, batch_messages: int = BATCH_MESSAGES
    ) -> "Replay":
        """Create a replay with batches of about `batch_messages` messages, in `create_time` order."""
        total = messages.count()
        num_batches = total // batch_messages + 1
        files_per_batch = total // (num_batches * FILE_MESSAGES) + 1
        ordered = messages.repartitionByRange(
            num_batches * files_per_batch, "create_time", *schemas.MESSAGE_ID_COLUMNS
        )
        return cls(
            ordered,
            lpad(floor(spark_partition_id() / files_per_batch).cast("string"), 10, "0"),
        )

    def feed(self, query: StreamingQuery) -> None:
        """Feed a running query on `stream` one batch per micro-batch, then stop it. One rename publishes each batch."""
        try:
            for batch_dir in self._pending.subfolders():
                self._pending.move(batch_dir, self._released)
                query.processAllAvailable()
        finally:
            query.stop()

"""Ingest the topic into an append-only landing table of semi-structured records, then load silver and gold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    cardinality,
    col,
    json_object_keys,
    lit,
    struct,
    to_json,
    to_variant_object,
    variant_get,
    when,
)
from pyspark.sql.types import StructType

from gaugeline.functions.parsing import pushdown_barrier_sql, parse_json_object_sql
from gaugeline.functions.payloads import DECODED_SCHEMA, ALLOW_DUPLICATE_KEYS_CONF
from gaugeline.functions.times import floor_div, to_epoch_micros
from gaugeline.operators import bronze, silver, tallies
from gaugeline.operators.joins import build_join_condition
from gaugeline.schemas import (
    COUNT,
    MESSAGE,
    MESSAGE_ID_COLUMNS,
    SILVER_READING,
    TEXT,
    TIME,
    VARIANT,
    build_schema,
)
from gaugeline.session import session_settings
from gaugeline.sources.topic import DEFAULT_TOPIC
from gaugeline.storage.folders import Location
from gaugeline.storage.merges import combine_into, filter_by
from gaugeline.storage.scratch import cached
from gaugeline.storage.table import Step, Table
from gaugeline.streaming.job import (
    RAW_MESSAGE_CONF,
    DeduplicatedLog,
    FilteredDeduplicatedLog,
    StreamJob,
)

# Store the id and timestamp as top-level columns alongside the metadata, so that duplicate lookups can skip files.
MESSAGE_METADATA = build_schema(
    partition_id=COUNT, message_offset=COUNT, create_time=TIME
)
# Decoded fields are top-level too, so models never re-parse a landed message and their filters are pushed down.
LANDED_RECORD = StructType(
    [
        *build_schema(
            MESSAGE_METADATA, record_metadata=VARIANT, record_content=VARIANT
        ),
        *DECODED_SCHEMA,
    ]
)
# Variant shredding would store those fields as columns a second time, and every read would have to rebuild the objects.
NO_VARIANT_SHREDDING_CONF = {
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
}


def _is_json_object() -> Column:
    return col("record_content").isNotNull()


def _create_time_millis() -> Column:
    return floor_div(to_epoch_micros("create_time"), 1000)


class LandingJob(StreamJob):
    """Writes each message exactly once: to `records` if its payload is a JSON object, otherwise to `dead_letters`."""

    def __init__(self, spark: SparkSession, home: Location, topic: str = DEFAULT_TOPIC):
        super().__init__(spark, home)
        self.topic = topic
        self.records = FilteredDeduplicatedLog(
            spark,
            self.home / "records",
            LANDED_RECORD,
            MESSAGE_ID_COLUMNS,
            "create_time",
            _is_json_object(),
        )
        self.dead_letters = DeduplicatedLog(
            spark,
            self.home / "dead_letters",
            MESSAGE,
            MESSAGE_ID_COLUMNS,
            "create_time",
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        """Deduplicate and parse a micro-batch, then route each message to `records` or `dead_letters`.

        Parsing follows deduplication because that shuffle spreads a skewed partition across all tasks.

        JSON objects are written directly. Dead letters are then selected from the messages that the write rejected,
        so only ids need to be cached. The write itself reports the rejected ids. Only a retried step, which writes
        nothing, has to anti-join the batch against the landed records.
        """
        is_retry = self.records.has_applied(step)
        id_columns = MESSAGE_METADATA.names
        with (
            session_settings(
                batch.sparkSession,
                ALLOW_DUPLICATE_KEYS_CONF
                | NO_VARIANT_SHREDDING_CONF
                | RAW_MESSAGE_CONF,
            ),
            cached(batch.select(*id_columns)) as ids,
        ):
            parsed_df = self._parsed(self.records.distinct(batch)).select(
                *LANDED_RECORD.names
            )
            landed_df = self.records.add_distinct(parsed_df, step, ids).alias("landed")
            with self.records.turned_away(ids) as rejected_ids:
                if is_retry:
                    rejected_ids = ids.alias("sent").join(
                        landed_df,
                        build_join_condition("sent", "landed", id_columns[::-1]),
                        "left_anti",
                    )
                invalid_df = self._parsed(
                    filter_by(rejected_ids, "left_semi")(batch)
                ).filter(~_is_json_object())
                self.dead_letters.add_new(invalid_df.select(*MESSAGE.names), step)

    def read(self) -> DataFrame:
        """Return the landed records with their metadata flattened and their content as a JSON string.

        The id and timestamp come from top-level columns, which is much cheaper than extracting them from the metadata.
        """
        json_df = self.records.read().withColumn(
            "record_content", to_json("record_content")
        )
        return json_df.select(
            *MESSAGE_ID_COLUMNS,
            variant_get("record_metadata", "$.topic", "string").alias("topic"),
            _create_time_millis().alias("create_ms"),
            variant_get("record_metadata", "$.key", "string").alias("message_key"),
            cardinality(json_object_keys("record_content")).alias("field_count"),
            "record_content",
        )

    def _parsed(self, messages: DataFrame) -> DataFrame:
        metadata = struct(
            lit(self.topic).alias("topic"),
            col("partition_id").alias("partition"),
            col("message_offset").alias("offset"),
            _create_time_millis().alias("CreateTime"),
            col("message_key").alias("key"),
        )
        parsed_df = bronze.decode(
            messages.selectExpr(
                "*",
                pushdown_barrier_sql(record_content=parse_json_object_sql("payload")),
            )
        )
        dead_letter_payload = when(col("record_content").isNull(), col("payload"))
        return parsed_df.withColumns(
            {
                "record_metadata": to_variant_object(metadata),
                "payload": dead_letter_payload,
            }
        )


class LandingToGoldJob(LandingJob):
    """Ingests the topic and routes each newly landed record to `quarantine`, or to `silver` and the `gold` summary."""

    def __init__(self, spark: SparkSession, home: Location, topic: str = DEFAULT_TOPIC):
        super().__init__(spark, home, topic)
        self.quarantine = Table(spark, self.home / "quarantine", LANDED_RECORD)
        self.silver = Table(spark, self.home / "silver", SILVER_READING)
        self.gold = Table(
            spark, self.home / "gold", tallies.schema(sensor_id=TEXT, metric_name=TEXT)
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        super().apply(batch, step)
        decoded_df = self.records.read_last_written()
        self.quarantine.append(
            decoded_df.filter(col("fault").isNotNull()).select(*LANDED_RECORD.names),
            step,
        )
        readings = self.silver.append(
            silver.silver_readings(bronze.filter_readable(decoded_df)), step
        ).read_last_written()
        keys = ["sensor_id", "metric_name"]
        partial_aggs = readings.groupBy(*keys).agg(
            *tallies.build_partial_aggs(col("metric_value"))
        )
        combine_into(self.gold, partial_aggs, tallies.make_aggregate_merger(keys), step)

    def read(self) -> DataFrame:
        """Return the summary per sensor and metric over all distinct messages processed so far."""
        return self.gold.read().select(
            "sensor_id",
            col("metric_name").alias("metric_type"),
            col("reading_count").alias("total_readings"),
            tallies.mean().alias("avg_reading_value"),
            col("max_value").alias("peak_reading_value"),
            col("critical_count").alias("health_status_count"),
        )

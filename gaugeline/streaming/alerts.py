"""Streaming alerts for health status changes and for high temperature correlated with high vibration."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from gaugeline import schemas
from gaugeline.functions import folds
from gaugeline.functions.readings import (
    TEMPERATURE_THRESHOLD,
    VIBRATION_THRESHOLD,
    all_not_null,
    health_flag,
)
from gaugeline.functions.times import (
    date_of,
    timedelta_to_micros,
    time_bucket_index,
    to_epoch_micros,
)
from gaugeline.operators import bronze, silver
from gaugeline.operators.joins import get_max_row_per_key
from gaugeline.operators.ordered import (
    BoundedWindowColumns,
    OrderedGroups,
    with_trailing_aggregates,
)
from gaugeline.operators.series import SERIES_KEYS, TIME, VALUE
from gaugeline.schemas import (
    COUNT,
    DATE,
    MESSAGE_ID_COLUMNS,
    NUMBER,
    READING,
    SILVER_READING,
    TEXT,
    build_schema,
)
from gaugeline.storage.folders import Location
from gaugeline.storage.merges import upsert_into
from gaugeline.storage.scratch import cached
from gaugeline.storage.table import Step, Table
from gaugeline.streaming.job import DeduplicatedLog, StreamJob

HEALTH_CHANGE = build_schema(
    sensor_id=TEXT,
    metric_name=TEXT,
    changed_at=schemas.TIME,
    old_status=TEXT,
    new_status=TEXT,
    metric_value=NUMBER,
)
HEAT_ALERT = build_schema(
    partition_id=COUNT,
    message_offset=COUNT,
    sensor_id=TEXT,
    ingestion_timestamp=schemas.TIME,
    temperature=NUMBER,
    vibration_count=COUNT,
    peak_vibration=NUMBER,
)


class HealthChangeAlertJob(StreamJob):
    """Appends an alert whenever the health status of a series changes. The initial status is healthy.

    Readings are processed in send order, and any reading whose timestamp is not later than all previous ones is
    ignored. Micro-batches must therefore arrive in send order, which `Replay.in_sending_order` ensures for a replay;
    row order within a batch does not matter. The rule is implemented as a running maximum, which, unlike a per-key
    state function, can be parallelized across tasks when a batch is skewed towards one sensor.
    """

    needs_sending_order = True

    def __init__(self, spark: SparkSession, home: Location):
        super().__init__(spark, home)
        self.alerts = Table(spark, self.home / "alerts", HEALTH_CHANGE)
        self.accepted = Table(spark, self.home / "last_accepted", READING)

    def prepare(self, messages: DataFrame) -> DataFrame:
        readings = silver.clean_readings(bronze.to_typed_messages(messages)).filter(
            all_not_null(*READING.names)
        )
        return readings.select(
            *READING.names,
            to_epoch_micros("create_time").alias("sent"),
            *MESSAGE_ID_COLUMNS,
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        """Compute the alerts and the few candidates for each series' latest reading in a single pass.

        A redelivered message is not newer than its first delivery, so it is ignored without prior deduplication.
        """
        arrival_order = ["sent", *MESSAGE_ID_COLUMNS]
        # The stored reading has null arrival columns, so it sorts first and wins timestamp ties like any earlier row.
        precedence = [col(TIME), isnull("sent"), *map(bitwise_not, arrival_order)]
        rank_key = struct(*precedence, VALUE)
        is_accepted = isnotnull("sent") & (
            isnull("before") | (col(TIME) > col("before")[TIME])
        )
        is_superseded = (
            (col("next_time") > col(TIME)) | (col("before") >= rank_key)
        ).eqNullSafe(True)
        # Adding zero normalizes -0.0 to 0.0.
        new_df = batch.withColumn(VALUE, col(VALUE) + 0.0)
        with cached(
            new_df.unionByName(self.accepted.read(), allowMissingColumns=True)
        ) as readings:
            lead_columns = BoundedWindowColumns(
                lambda window: {"next_time": lead(TIME).over(window)}, after=1
            )
            series = OrderedGroups.of(
                readings, SERIES_KEYS, arrival_order, lead_columns, allow_copies=True
            )
            running_df = series.with_running(
                inclusive=False, before=folds.greatest(rank_key)
            ).rows
            status_df = running_df.withColumns(
                {
                    "old_status": health_flag(f"before.{VALUE}"),
                    "new_status": health_flag(),
                }
            )
            flagged_df = status_df.withColumn(
                "is_change", is_accepted & (col("old_status") != col("new_status"))
            )
            with cached(
                flagged_df.filter(col("is_change") | ~is_superseded).drop(
                    "before", "next_time"
                )
            ) as candidates:
                changes = candidates.filter("is_change").withColumnRenamed(
                    TIME, "changed_at"
                )
                self.alerts.append(changes.select(*HEALTH_CHANGE.names), step)
                self.accepted.replace(
                    get_max_row_per_key(
                        candidates, SERIES_KEYS, precedence, [VALUE, TIME]
                    ),
                    step,
                )

    def read(self) -> DataFrame:
        return self.alerts.read()


class HeatVibrationAlertJob(StreamJob):
    """Alerts on high-temperature readings whose sensor also reported high vibration at most `within` before or after.

    Either reading may arrive days late, so all readings above their threshold are stored in `excesses`. Each
    micro-batch recomputes the alerts close in time to its new readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: Location,
        within: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, home)
        self.within = within
        self.excesses = DeduplicatedLog(
            spark, self.home / "excesses", SILVER_READING, MESSAGE_ID_COLUMNS, TIME
        )
        self.alerts = Table(
            spark, self.home / "alerts", build_schema(HEAT_ALERT, day=DATE), ["day"]
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        name, value = col("metric_name"), col(VALUE)
        is_high_temp = (name == "TEMPERATURE") & (value > TEMPERATURE_THRESHOLD)
        is_high_vibration = (name == "VIBRATION") & (value > VIBRATION_THRESHOLD)
        return silver.messages_to_silver(messages).filter(
            isnotnull(TIME) & (is_high_temp | is_high_vibration)
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        is_initial_load = not self.excesses.has_files()
        new_df = self.excesses.add_new(batch, step)
        with cached(
            new_df if is_initial_load else self._surroundings(new_df)
        ) as affected_df:
            upsert_into(
                self.alerts,
                self._matches(affected_df).withColumn("day", date_of(TIME)),
                MESSAGE_ID_COLUMNS,
                step,
            )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")

    def _surroundings(self, new_df: DataFrame) -> DataFrame:
        """Return the stored temperature readings that `new_df` can affect and the vibration readings they can match.

        With time buckets of width `within`, the former are at most one bucket from a new reading and the latter at
        most two. There can be as many buckets as readings, so use a sort-merge join and never broadcast them.
        """
        time, margin = col(TIME), 3 * self.within
        days = (
            new_df.select(
                explode(sequence(date_of(time - margin), date_of(time + margin)))
            )
            .distinct()
            .collect()
        )
        buckets = new_df.select(
            "sensor_id", time_bucket_index(TIME, self.within).alias("center")
        ).distinct()
        neighbor_buckets = (
            buckets.withColumn("away", explode(lit([-2, -1, 0, 1, 2])))
            .withColumn("metric_name", explode(lit(["TEMPERATURE", "VIBRATION"])))
            .filter((F.abs("away") < 2) | (col("metric_name") == "VIBRATION"))
            .withColumn("slot", col("center") + col("away"))
        )
        stored_df = self.excesses.read([day for (day,) in days]).withColumn(
            "slot", time_bucket_index(TIME, self.within)
        )
        return stored_df.join(
            neighbor_buckets.hint("merge"), [*SERIES_KEYS, "slot"], "left_semi"
        ).drop("slot")

    def _matches(self, exceedances: DataFrame) -> DataFrame:
        """Return an alert for each high-temperature reading that has a matching vibration reading.

        Uses a trailing window of twice `within` that ends `within` after the reading, which avoids a range join.
        """
        is_high_temp = col("is_hot")
        within_micros = timedelta_to_micros(self.within)
        windowed_df = with_trailing_aggregates(
            exceedances.withColumn("is_hot", col("metric_name") == "TEMPERATURE"),
            ["sensor_id"],
            at=to_epoch_micros(TIME) + when(is_high_temp, within_micros).otherwise(0),
            value=when(~is_high_temp, col(VALUE)),
            width=2 * within_micros,
            folds={
                "vibration_count": folds.value_count,
                "peak_vibration": folds.greatest,
            },
            ties=["is_hot", *MESSAGE_ID_COLUMNS],
        )
        alerts = windowed_df.filter(
            is_high_temp & isnotnull("peak_vibration")
        ).withColumnRenamed(VALUE, "temperature")
        return alerts.select(*HEAT_ALERT.names)

"""Data quality audits of the stream: payload fields, offsets, late readings, device clocks and reported statuses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    floor,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rtrim,
    schema_of_variant,
    shiftright,
    size,
    substring,
    trim,
    try_divide,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from gaugeline.functions.parsing import pushdown_barrier_sql, parse_json_object_sql
from gaugeline.functions.payloads import ALLOW_DUPLICATE_KEYS_CONF
from gaugeline.functions.readings import (
    ACCEPTED_METRICS,
    DEVICE_STATUSES,
    all_not_null,
    clean_metric_name,
    health_flag,
)
from gaugeline.functions.times import (
    HALF_HOUR,
    from_epoch_micros,
    timedelta_to_micros,
    seconds_between,
    time_bucket_index,
)
from gaugeline.operators.bronze import deduplicate_messages
from gaugeline.operators.joins import join_salted_lookup
from gaugeline.schemas import MESSAGE_ID_COLUMNS
from gaugeline.session import session_settings
from gaugeline.storage.scratch import materialize

# Audit offsets in blocks of 2**22: each fits in one task, and even a partition of 10**12 messages has few blocks.
OFFSET_BLOCK_BITS = 22
# Deduplication holds a task's payloads in memory, so repartition to about this many payloads per task.
PAYLOADS_PER_TASK = 250_000
# Maps the prefix of a variant type name to its JSON type. All other types are numbers.
JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def _json_type(value: Column) -> Column:
    type_map = create_map(*(lit(item) for pair in JSON_TYPES.items() for item in pair))
    prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 3)
    return coalesce(try_element_at(type_map, prefix), lit("number"))


def _count_fields(messages: DataFrame) -> DataFrame:
    num_partitions = max(
        messages.count() // PAYLOADS_PER_TASK + 1,
        messages.sparkSession.sparkContext.defaultParallelism,
    )
    objects = (
        deduplicate_messages(
            messages.repartition(num_partitions, *MESSAGE_ID_COLUMNS),
            "create_time",
            "payload",
        )
        .selectExpr(
            "create_time",
            pushdown_barrier_sql(
                fields=f"({parse_json_object_sql('payload')})::map<string, variant>"
            ),
        )
        .filter(col("fields").isNotNull())
    )
    # Each object yields exactly one row at position 0 (null if it is empty), so those rows give the object count.
    fields = objects.select(
        "create_time", posexplode_outer("fields").alias("place", "field_name", "value")
    )
    return fields.groupBy(
        "field_name", _json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("message_count"),
        count_if(zeroifnull("place") == 0).alias("objects"),
        F.min("create_time").alias("first_seen"),
        F.max("create_time").alias("last_seen"),
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields by JSON type, with their share of objects and first and last seen times.

    Payloads are parsed the same way as in the landing step, so a duplicate key counts once, with its last value.
    """
    with session_settings(messages.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        profile = materialize(_count_fields(messages))
    share = col("message_count") / profile.agg(F.sum("objects")).scalar()
    return profile.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "message_count",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge audited offset ranges into one per key, including the gaps between consecutive ranges."""
    previous_last_offset = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap = col("gap")
    return (
        ranges.withColumn(
            "gap", zeroifnull(col("first_offset") - previous_last_offset - 1)
        )
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("message_count").alias("message_count"),
            F.sum("redeliveries").alias("redeliveries"),
            (F.sum("gap_count") + count_if(gap > 0)).alias("gap_count"),
            F.sum(col("missing_offsets") + gap).alias("missing_offsets"),
            F.max(greatest("largest_gap", gap)).alias("largest_gap"),
        )
    )


def _audit_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Audit each range of 64 consecutive offsets as a bitmap, so that only the bitmaps are shuffled."""
    bitmaps = messages.groupBy(
        "partition_id", shiftright("message_offset", 6).alias("word")
    ).agg(
        bit_or(expr("shiftleft(1L, int(message_offset & 63))")).alias("bits"),
        count("*").alias("deliveries"),
    )
    # One character per offset, from the highest received down to the lowest: 1 if received, 0 if missing.
    bit_string = rtrim(F.bin("bits"), lit("0"))
    received_count = bit_count("bits")
    last_offset = col("word") * 64 + (length(F.bin("bits")) - 1)
    gaps = regexp_extract_all(bit_string, lit("(0+)"))
    return bitmaps.select(
        "partition_id",
        (last_offset - (length(bit_string) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        received_count.alias("message_count"),
        (col("deliveries") - received_count).alias("redeliveries"),
        size(gaps).alias("gap_count"),
        (length(bit_string) - received_count).alias("missing_offsets"),
        length(array_max(gaps)).alias("largest_gap"),
    )


def audit_offsets(
    messages: DataFrame, stretch_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Count missing and redelivered messages per topic partition, merging ranges within blocks and then across them."""
    ranges = _audit_offset_bitmaps(messages).withColumn(
        "stretch", shiftright("first_offset", stretch_bits)
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(ranges, "partition_id", "stretch"), "partition_id"
    )


def late_reading_audit(
    typed: DataFrame, run_interval: timedelta = HALF_HOUR
) -> DataFrame:
    """Count, per run, the readings a global watermark drops and how many of them a per-sensor watermark would keep.

    Both watermarks are running maxima over per-run aggregates, so each window holds at most one row per run.
    """
    time = col("ingestion_timestamp")
    global_watermark = col("mark")
    sensor_watermark = col("own_mark")
    timestamped = typed.filter(all_not_null("sensor_id", "ingestion_timestamp"))
    bucketed = timestamped.withColumn(
        "slot", time_bucket_index("create_time", run_interval)
    )
    columns = ["slot", "sensor_id", "ingestion_timestamp"]
    readings = materialize(deduplicate_messages(bucketed, *columns).select(*columns))

    def compute_watermarks(*keys: str) -> DataFrame:
        prior_runs = (
            Window.partitionBy(*keys)
            .orderBy("slot")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        per_run = readings.groupBy(*keys, "slot").agg(
            F.max(time).alias("newest"), count("*").alias("reading_count")
        )
        return per_run.withColumn("mark", F.max("newest").over(prior_runs)).drop(
            "newest"
        )

    runs = materialize(compute_watermarks())
    dropped = (
        join_salted_lookup(readings, runs, ["slot"], "reading_count")
        .filter(time <= global_watermark)
        .select(*columns)
    )
    sensor_runs = compute_watermarks("sensor_id").withColumnRenamed("mark", "own_mark")
    dropped_counts = dropped.groupBy(*columns).agg(count("*").alias("copies"))
    dropped_per_run = (
        join_salted_lookup(
            dropped_counts, sensor_runs, ["sensor_id", "slot"], "reading_count"
        )
        .groupBy("slot")
        .agg(
            F.sum("copies").alias("dropped"),
            F.sum(
                when(
                    sensor_watermark.isNull() | (time > sensor_watermark), col("copies")
                )
            ).alias("missed_updates"),
        )
    )
    return runs.join(dropped_per_run, "slot", "left").select(
        from_epoch_micros(col("slot") * timedelta_to_micros(run_interval)).alias(
            "slot_start"
        ),
        "mark",
        "reading_count",
        *(zeroifnull(name).alias(name) for name in ("dropped", "missed_updates")),
    )


def audit_device_clocks(
    typed: DataFrame,
    tolerance: timedelta = timedelta(minutes=1),
    reset_age: timedelta = timedelta(days=365),
    min_agreeing: int = 3,
) -> DataFrame:
    """Classify each sensor's clock skew by comparing reading timestamps with message send times.

    A lag above `reset_age` indicates a clock reset. For other readings, transit delays can only increase the lag,
    so one small lag shows that a clock is in sync and one lag below `-tolerance` shows that it is ahead.
    A large lag may just be a late message. A clock is therefore `behind` only if at least `min_agreeing` distinct
    timestamps, and at least half of them all, fall in the minimum lag's bucket (of width `tolerance`) or the next.
    Otherwise it is `unknown`.
    """
    lag = col("lag")
    min_lag = col("least_lag_seconds")
    tolerance_seconds = tolerance.total_seconds()
    timestamped = typed.filter(all_not_null("sensor_id", "ingestion_timestamp"))
    lags = timestamped.withColumn(
        "lag", seconds_between("ingestion_timestamp", "create_time")
    )
    is_reset = lag > reset_age.total_seconds()
    conditions = {
        "reading_count": lit(True),
        "ahead_count": lag < 0,
        "reset_count": is_reset,
    }
    per_timestamp = (
        deduplicate_messages(lags, "sensor_id", "ingestion_timestamp", "lag")
        .groupBy("sensor_id", "ingestion_timestamp")
        .agg(
            *(count_if(conditions[name]).alias(name) for name in conditions),
            F.min(when(~is_reset, lag)).alias("lag"),
        )
    )
    totals = [F.sum(name).alias(name) for name in conditions]
    # All negative lags share one bucket, which limits a sensor to about `reset_age / tolerance` buckets.
    lag_buckets = per_timestamp.groupBy(
        "sensor_id",
        when(lag < 0, -1).otherwise(floor(lag / tolerance_seconds)).alias("band"),
    ).agg(*totals, F.min(lag).alias("lag"), count(lag).alias("moments"))
    is_near_min_lag = (
        col("band") <= F.min("band").over(Window.partitionBy("sensor_id")) + 1
    )
    is_steady = F.sum("agreeing") >= greatest(lit(min_agreeing), F.sum("moments") / 2)
    per_sensor = (
        lag_buckets.withColumn("agreeing", when(is_near_min_lag, col("moments")))
        .groupBy("sensor_id")
        .agg(
            *totals, F.min(lag).alias("least_lag_seconds"), is_steady.alias("is_steady")
        )
    )
    clock_status = (
        when(min_lag < -tolerance_seconds, "ahead")
        .when(col("reset_count") > 0, "reset")
        .when(min_lag <= tolerance_seconds, "in_step")
        .when(col("is_steady"), "behind")
        .otherwise("unknown")
    )
    return per_sensor.withColumn("clock", clock_status).drop("is_steady")


def audit_metric_names(typed: DataFrame) -> DataFrame:
    """List each raw metric name that reaches silver with its cleaned name, accepted flag and usage counts."""
    per_sensor = typed.filter(all_not_null("sensor_id", "metric_name")).groupBy(
        "metric_name", "sensor_id"
    )
    raw_names = (
        per_sensor.agg(
            count("*").alias("readings"), F.min("create_time").alias("first_seen")
        )
        .groupBy(col("metric_name").alias("raw_name"))
        .agg(
            F.sum("readings").alias("reading_count"),
            count("*").alias("sensor_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    clean_name = clean_metric_name("raw_name")
    return raw_names.withColumns(
        {"clean_name": clean_name, "accepted": clean_name.isin(*ACCEPTED_METRICS)}
    )


def audit_status_agreement(typed: DataFrame) -> DataFrame:
    """Count device-reported statuses per metric and computed health flag, and compute their agreement rate."""
    reported_status = upper(trim("status"))
    flagged = typed.filter(col("metric_value").isNotNull()).withColumns(
        {
            "metric_name": clean_metric_name(),
            "health_flag": health_flag(),
            "status": when(
                reported_status.isin(*DEVICE_STATUSES), reported_status
            ).otherwise("OTHER"),
        }
    )
    status_counts = (
        count_if(col("status") == status).alias(f"reported_{status.lower()}")
        for status in (*DEVICE_STATUSES, "OTHER")
    )
    expected_status = when(col("health_flag") == "HEALTHY", "OK").otherwise(
        col("health_flag")
    )
    agreement = try_divide(
        count_if(col("status") == expected_status), count_if(col("status") != "OTHER")
    )
    deduplicated = deduplicate_messages(flagged, "metric_name", "health_flag", "status")
    return deduplicated.groupBy("metric_name", "health_flag").agg(
        *status_counts, agreement.alias("agreement")
    )

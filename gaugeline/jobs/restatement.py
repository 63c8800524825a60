"""Load batch files and their later corrections into staging and update the hourly aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from gaugeline import schemas
from gaugeline.functions.readings import is_finite
from gaugeline.functions.times import date_of, truncate_to_hour
from gaugeline.operators import gold, silver
from gaugeline.operators.joins import build_join_condition, join_lookup
from gaugeline.storage.folders import Folder, Location
from gaugeline.storage.scratch import cached, create_empty_df
from gaugeline.storage.table import Step, Table

GROUP_KEYS = ("sensor_id", "metric_name", "observation_hour")


class RestatementJob:
    """Incrementally maintains the `staging` and hourly `gold` tables so that they match a full rebuild.

    Both are stored under `home` and partitioned by reading date. `restated` holds the groups affected by the latest
    load, with their previous count and status.
    """

    def __init__(self, spark: SparkSession, home: Location):
        home = Folder.at(spark, home)
        empty_df = _extract_readings(create_empty_df(spark, schemas.WIDE_READING))
        self.staging = Table(spark, home / "staging", empty_df.schema, ["day"])
        self.gold = Table(
            spark, home / "gold", _aggregate_hourly(empty_df).schema, ["day"]
        )
        self.restated = Table(spark, home / "restated")
        self._file_days = Table(spark, home / "file_days")

    def load(self, wide_df: DataFrame, step: Step) -> None:
        """Load the rows of `wide_df`, replacing all readings previously loaded from files with the same names.

        Only partitions with old or new readings from those files are read or rewritten. The affected groups are
        persisted first and gold is updated in a single commit, so retrying completes an interrupted load.
        """
        with cached(
            wide_df.select(col("file_name").alias("metadata_filename")).distinct()
        ) as file_names_df:
            new_df = _extract_readings(wide_df)
            file_days_df = self._file_days.append(
                new_df.select("metadata_filename", "day").distinct(), step
            ).read()
            days = [
                day
                for (day,) in file_days_df.join(file_names_df, "metadata_filename")
                .select("day")
                .distinct()
                .collect()
            ]
            changed_df = (
                self.staging.read(days)
                .join(file_names_df, "metadata_filename", "left_semi")
                .unionByName(new_df)
            )
            affected_keys_df = (
                changed_df.withColumn(
                    "observation_hour", truncate_to_hour("ingestion_timestamp")
                )
                .select(*GROUP_KEYS)
                .distinct()
            )
            previous_df = self.gold.read(days).selectExpr(
                *GROUP_KEYS, "reading_count old_count", "health_status old_status"
            )
            self.restated.replace(
                join_lookup(affected_keys_df, previous_df, GROUP_KEYS), step
            )
            retained_df = self.staging.read(days).join(
                file_names_df, "metadata_filename", "left_anti"
            )
            self.staging.replace(new_df.unionByName(retained_df), step, days)
        restated_df = self.restated.read().alias("touched")
        join_condition = build_join_condition("hours", "touched", GROUP_KEYS)
        unchanged_df = (
            self.gold.read(days)
            .alias("hours")
            .join(restated_df, join_condition, "left_anti")
        )
        recomputed_df = (
            _aggregate_hourly(self.staging.read(days))
            .alias("hours")
            .join(restated_df, join_condition, "left_semi")
        )
        self.gold.replace(unchanged_df.unionByName(recomputed_df), step, days)

    def report(self) -> DataFrame:
        """Return every group present before or after the latest load, with its `old_count` and `old_status`."""
        restated_df = (
            self.restated.read().withColumn("is_touched", lit(True)).alias("touched")
        )
        joined_df = (
            self.gold.read()
            .alias("hours")
            .join(
                restated_df,
                build_join_condition("hours", "touched", GROUP_KEYS),
                "full",
            )
        )

        def get_previous_value(old_col: str, current_col: str) -> Column:
            return when(col("is_touched"), col(old_col)).otherwise(col(current_col))

        return joined_df.select(
            *(
                coalesce(f"hours.{name}", f"touched.{name}").alias(name)
                for name in GROUP_KEYS
            ),
            "avg_reading",
            "max_reading",
            "min_reading",
            zeroifnull("reading_count").alias("reading_count"),
            "health_status",
            zeroifnull(get_previous_value("old_count", "hours.reading_count")).alias(
                "old_count"
            ),
            get_previous_value("old_status", "health_status").alias("old_status"),
        )


def _extract_readings(wide_df: DataFrame) -> DataFrame:
    valid_df = silver.wide_to_long(wide_df).filter(
        col("sensor_id").isNotNull() & is_finite("metric_value")
    )
    return valid_df.withColumn("day", date_of("ingestion_timestamp"))


def _aggregate_hourly(readings_df: DataFrame) -> DataFrame:
    return gold.aggregate_hourly_with_health(readings_df).withColumn(
        "day", date_of("observation_hour")
    )

"""Storage for the slowly changing dimension (SCD) Type 2 history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeline import schemas
from gaugeline.operators import history
from gaugeline.storage.folders import Location
from gaugeline.storage.table import Step, Table


class HistoryTable:
    """SCD Type 2 table partitioned into open and closed versions, so a snapshot reads and rewrites only open ones."""

    def __init__(self, spark: SparkSession, location: Location):
        schema = schemas.build_schema(schemas.HISTORY, state=schemas.TEXT)
        self.table = Table(spark, location, schema, ["state"], rebalance=False)

    def read(self) -> DataFrame:
        return self.table.read().drop("state")

    def start_from(self, versions_df: DataFrame) -> "HistoryTable":
        """Seed the table with an existing history. Subsequent calls are no-ops."""
        self.table.append(_with_state(versions_df), Step("start"))
        return self

    def backfill(self, staged_df: DataFrame) -> "HistoryTable":
        """Overwrite the history with the result that nightly snapshots of each day's loads would have produced."""
        self.table.replace(_with_state(history.backfill(staged_df)))
        return self

    def snapshot(self, staged_df: DataFrame, run_time: datetime) -> "HistoryTable":
        """Close and open versions in a single commit. This is a no-op unless `run_time` is after the last run."""
        step = Step.at("snapshot", run_time)
        if not self.table.has_applied(step):
            updated_df = history.snapshot(
                self.table.read(["open"]).drop("state"), staged_df, run_time
            )
            self.table.replace(_with_state(updated_df), step, partitions=["open"])
        return self

    def repair(self, quarantine: Table, run_time: datetime) -> DataFrame:
        """Repair the history, write it if it passes the integrity check, and return it with a `shortened` column.

        Rejected rows are written to `quarantine` first. Repeating a run changes neither table.
        """
        step = Step.at("repair", run_time)
        repaired = history.repair(self.read())
        if not history.check_integrity(repaired.kept).filter(~col("sound")).isEmpty():
            raise RuntimeError(
                f"The repair left overlapping versions, so {self.table.folder.uri} stays as it was"
            )
        quarantine.append(repaired.set_aside, step)
        self.table.replace(_with_state(repaired.kept.drop("shortened")), step)
        return repaired.kept


def _with_state(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn(
        "state", when(col("valid_to").isNull(), "open").otherwise("closed")
    )

"""Archive old staging rows without causing the history snapshot to treat inactive sensors as deleted."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from gaugeline import schemas
from gaugeline.functions.times import timestamp_literal
from gaugeline.operators.history import get_current_readings
from gaugeline.operators.joins import build_join_condition
from gaugeline.storage.folders import Folder, Location
from gaugeline.storage.table import Step, Table

STEP_NAME = "retention"


class StagingRetention:
    """Moves expired rows from `staging` to the `cold` table under `home`.

    Each sensor's current reading is pinned: it stays in staging regardless of age.
    """

    def __init__(self, staging: Table, home: Location):
        home = Folder.at(staging.spark, home)
        self.staging = staging
        self.cold = Table(staging.spark, home / "cold", schemas.STAGED_READING)
        self._pins = Table(staging.spark, home / "pins")

    def run(self, cutoff: datetime) -> "StagingRetention":
        """Resume any interrupted run, then archive the rows loaded before `cutoff`.

        A cutoff no later than the previous one archives nothing new.
        """
        if (last_started := self._pins.steps().get(STEP_NAME)) is not None:
            self._move(Step(STEP_NAME, last_started))
        self._move(Step.at(STEP_NAME, cutoff))
        return self

    def tiers(self, cutoff: datetime) -> DataFrame:
        """Return the rows of both tables with their tier: `cold`, `pinned` (expired but retained) or `recent`."""
        staging_df = self.staging.read().withColumn(
            "tier", when(_is_expired(cutoff), "pinned").otherwise("recent")
        )
        return staging_df.unionByName(self.cold.read().withColumn("tier", lit("cold")))

    def _move(self, step: Step) -> None:
        """Move expired, unpinned rows to the cold table.

        Pinned readings are persisted first, so both writes split the rows identically even if a load runs between them.
        """
        staging_df = self.staging.read()
        is_expired = _is_expired(step.moment)
        pinned_df = (
            self._pins.replace(get_current_readings(staging_df), step)
            .read()
            .alias("pins")
        )
        expired_df = staging_df.filter(is_expired).alias("old")
        is_pinned = build_join_condition("old", "pins", schemas.READING.names)
        self.cold.append(expired_df.join(pinned_df, is_pinned, "left_anti"), step)
        self.staging.replace(
            staging_df.filter(~is_expired).union(
                expired_df.join(pinned_df, is_pinned, "left_semi")
            ),
            step,
        )


def _is_expired(cutoff: datetime) -> Column:
    return col("load_timestamp") < timestamp_literal(cutoff)

"""Half-hourly pipeline that ingests pending batch files and builds the warehouse models. Works with any scheduler."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import checks
from gaugeline.jobs.history import HistoryTable
from gaugeline.jobs.lake import LakeIngestionJob
from gaugeline.jobs.staging import StageLoader
from gaugeline.jobs.warehouse import Source, Warehouse
from gaugeline.operators.quality import get_silver_checks
from gaugeline.session import run_concurrently
from gaugeline.storage.folders import Location
from gaugeline.storage.ledger import FileClaim


class ScheduledPipeline(LakeIngestionJob):
    """Reads batch files from `landing`, CSV files from `stage`, and ingested messages from `messages`.

    The lake zones, the archive and all tables are stored under `home`. `staged_before` holds rows staged before the
    first run; they are treated as part of staging and read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: Location,
        stage: Location,
        messages: Source,
        home: Location,
        schema_prefix: str = "",
        staged_before: DataFrame | None = None,
    ):
        super().__init__(spark, landing, home)
        self.messages = messages
        self.staged_before = staged_before
        self.loader = StageLoader(spark, stage, self.home / "staging")
        self.history = HistoryTable(spark, self.home / "history")
        self.warehouse = Warehouse(spark, self.home / "warehouse", schema_prefix)

    def steps(self) -> list[Callable[[FileClaim], None]]:
        return [
            self.upload,
            self.load_staging,
            self.snapshot,
            self.build_models,
            self.check,
            self.clear_landing,
        ]

    def staged(self) -> DataFrame:
        """Return all staging rows, including any in `staged_before`."""
        loaded_df = self.loader.staging.read()
        return (
            loaded_df
            if self.staged_before is None
            else loaded_df.unionByName(self.staged_before)
        )

    def load_staging(self, claim: FileClaim) -> None:
        self.loader.run(claim.taken_at)

    def snapshot(self, claim: FileClaim) -> None:
        self.history.snapshot(self.staged(), claim.taken_at)

    def build_models(self, claim: FileClaim) -> None:
        self.warehouse.build(
            self.messages,
            self.history.table,
            claim.step,
            check_silver=self.check_silver,
        )

    def check_silver(self, readings_df: DataFrame) -> None:
        checks.check_data_quality(readings_df, get_silver_checks())

    def check(self, claim: FileClaim) -> None:
        run_concurrently(
            self.spark,
            lambda: checks.check_freshness(
                self.warehouse.read("sensor_messages"), [claim.taken_at]
            ),
            lambda: checks.check_row_counts(
                self.staged(), self.warehouse.master.read()
            ),
        )

"""Build the bronze, silver and gold models and publish them in the session's catalog."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gaugeline import schemas
from gaugeline.operators import bronze, gold, master, silver
from gaugeline.session import run_concurrently
from gaugeline.storage.folders import Folder, Location
from gaugeline.storage.scratch import cached, create_empty_df
from gaugeline.storage.table import Step, Table, quote_sql_string

# Catalog schema in which each source and model is published.
SOURCE_SCHEMAS = {"sensor_messages": "stg_schema", "sensor_history": "rpt_schema"}
MODEL_SCHEMAS = {
    "bronze_readings": "stg_schema",
    "document_sensors": "stg_schema",
    "status_readings": "rpt_schema",
    "silver_readings": "rpt_schema",
    "sensor_metric_summary": "rpt_schema",
    "hourly_metric_stats": "data_marts",
    "hourly_sensor_stats": "rpt_schema",
    "master_full_load": "rpt_schema",
    "metric_health_summary": "rpt_schema",
    "sensor_analytics": "rpt_schema",
}
MASTER_MODEL = "master_full_load"

# A warehouse input: either a stored table or a SQL query.
Source = Table | str


class Warehouse:
    """Stores models under `home`, registers them as external tables and defines catalog views over them.

    `prefix` is prepended to the schema names so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, home: Location, prefix: str = ""):
        self.spark = spark
        self.home = Folder.at(spark, home)
        self.prefix = prefix
        self.master = Table(spark, self._folder(MASTER_MODEL), schemas.MASTER)

    def name(self, model: str) -> str:
        """Return the model's schema-qualified name."""
        return f"{self.prefix}{(SOURCE_SCHEMAS | MODEL_SCHEMAS)[model]}.{model}"

    def read(self, model: str) -> DataFrame:
        return self.spark.table(self.name(model))

    def build(
        self,
        messages: Source,
        history: Source,
        step: Step | None = None,
        full_refresh: bool = False,
        check_silver: Callable[[DataFrame], object] = lambda df: None,
    ) -> None:
        """Build every model from the `messages` and `history` sources. Views reflect later changes to both.

        Tables are fully rebuilt, except for the master, which is upserted unless `full_refresh` is set; `step` makes
        that merge idempotent on retry. A table switches to its new files only once they are complete. `check_silver`
        receives the new silver rows while their input is still cached, which avoids reading the table back.
        """
        for schema in sorted(set(MODEL_SCHEMAS.values())):
            location = quote_sql_string((self.home / schema).uri)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{schema} LOCATION {location}"
            )
        self._define("sensor_messages", messages)
        self._define("sensor_history", history)
        for view, columns in (
            ("bronze_readings", bronze.BRONZE_COLUMNS),
            ("status_readings", bronze.STATUS_COLUMNS),
        ):
            self._define(
                view,
                bronze.typed_messages_sql(
                    self.spark, self.name("sensor_messages"), columns
                ),
            )

        # Read the messages once so that all tables are built from the same snapshot, even if more are arriving.
        with cached(
            bronze.status_readings(bronze.to_typed_messages(self._rows(messages)))
        ) as status_df:
            typed_df = status_df.withColumnRenamed(
                "ingestion_ts", "ingestion_timestamp"
            )
            silver_df = silver.silver_readings(typed_df)
            # Write silver first to populate the cache. Concurrent writes would decode some messages again.
            self._rebuild("silver_readings", silver_df)
            run_concurrently(
                self.spark,
                lambda: self._rebuild(
                    "sensor_metric_summary", gold.sensor_metric_summary(silver_df)
                ),
                lambda: self._rebuild(
                    "hourly_metric_stats", gold.hourly_metric_stats(silver_df)
                ),
                lambda: self._rebuild(
                    "hourly_sensor_stats", gold.hourly_sensor_stats(status_df)
                ),
                lambda: self._rebuild(
                    "document_sensors",
                    create_empty_df(self.spark, schemas.DOCUMENT_SENSOR),
                ),
                lambda: self._merge_master(
                    bronze.bronze_readings(typed_df), step, full_refresh
                ),
                lambda: check_silver(silver_df),
            )

        table_names = {
            "master": self.name(MASTER_MODEL),
            "history": self.name("sensor_history"),
        }
        self._define(
            "metric_health_summary",
            gold.METRIC_HEALTH_SUMMARY_VIEW.format(**table_names),
        )
        self._define(
            "sensor_analytics", gold.SENSOR_ANALYTICS_VIEW.format(**table_names)
        )

    def report(self) -> DataFrame:
        """Return each model's catalog type (table or view), schema name and row count."""

        def summarize_model(model: str) -> DataFrame:
            is_view = self.spark.catalog.getTable(self.name(model)).tableType == "VIEW"
            return self.read(model).select(
                lit(model).alias("model"),
                lit("view" if is_view else "table").alias("kind"),
                lit(MODEL_SCHEMAS[model]).alias("schema_name"),
                count("*").alias("row_count"),
            )

        return reduce(DataFrame.union, map(summarize_model, MODEL_SCHEMAS))

    def _folder(self, model: str) -> Folder:
        return self.home / MODEL_SCHEMAS[model] / model

    def _rows(self, source: Source) -> DataFrame:
        return source.read() if isinstance(source, Table) else self.spark.sql(source)

    def _define(self, model: str, source: Source) -> None:
        if isinstance(source, Table):
            source.show_as(self.name(model))
        else:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(model)} AS {source}")

    def _rebuild(self, model: str, df: DataFrame) -> None:
        self._publish(model, Table(self.spark, self._folder(model)).replace(df))

    def _merge_master(
        self, readings_df: DataFrame, step: Step | None, full_refresh: bool
    ) -> None:
        master_df = (
            master.get_latest_per_sensor(readings_df)
            if full_refresh
            else master.merge(self.master.read(), readings_df)
        )
        self._publish(MASTER_MODEL, self.master.replace(master_df, step))

    def _publish(self, model: str, table: Table) -> None:
        name = self.name(model)
        columns_ddl = table.read().schema.toDDL()
        location = quote_sql_string(table.uris()[0])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")

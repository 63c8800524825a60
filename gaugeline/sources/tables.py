"""Input tables in a data directory, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas

TABLE_SCHEMAS = {
    "sensor_messages": schemas.MESSAGE,
    "staged_readings": schemas.STAGED_READING,
    "wide_readings": schemas.WIDE_READING,
    "batch_files": schemas.DELIVERY,
    "stage_files": schemas.DELIVERY,
    "sensor_master": schemas.MASTER,
    "sensor_history": schemas.HISTORY,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def build_table_sql(data_dir: str, name: str) -> str:
    """Build a SQL query that selects the table's declared columns, for use in catalog views."""
    return f"SELECT {', '.join(TABLE_SCHEMAS[name].names)} FROM parquet.`{get_table_path(data_dir, name)}`"

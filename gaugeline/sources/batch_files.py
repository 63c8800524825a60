"""Read and write Parquet batch files. Each file holds the wide rows of one delivery and is identified by name."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeline import schemas
from gaugeline.storage.folders import Folder, encode_name, source_file_name

CSV_BATCH_PATTERN = "sensor_batch_*.csv"
PARQUET_BATCH_PATTERN = "sensor_batch_*.parquet"


def write_batch_files(
    df: DataFrame, folder: Folder, file_names_df: DataFrame | None = None
) -> None:
    """Write one Parquet file per `file_name` in `df`, plus an empty one for each additional name in `file_names_df`.

    Uses PyArrow because Spark's writer cannot set output file names. Rows are streamed in batches, so a file need not
    fit in memory. Each file is published atomically and overwrites any existing file with the same name.
    """
    schema = to_arrow_schema(schemas.BATCH_FILE_ROW)

    def write_file(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with folder.publish(encode_name(key[0].as_py())) as file, parquet.ParquetWriter(
            file, schema
        ) as writer:
            for batch in batches:
                writer.write_batch(
                    batch.filter(pc.is_valid(batch["is_row"]))
                    .select(schema.names)
                    .cast(schema)
                )
        yield from ()

    flagged_df = df.withColumn("is_row", lit(True))
    if file_names_df is not None:
        flagged_df = flagged_df.unionByName(
            file_names_df.select("file_name"), allowMissingColumns=True
        )
    flagged_df.groupBy("file_name").applyInArrow(
        write_file, "done boolean"
    ).write.format("noop").mode("append").save()


def read_batch_files(
    spark: SparkSession, folder: Folder, **options: str | bool
) -> DataFrame:
    """Read all batch files in the folder, adding each row's source `file_name`."""
    df = (
        spark.read.schema(schemas.BATCH_FILE_ROW)
        .options(**options)
        .parquet(folder.create().pattern)
    )
    return df.withColumn("file_name", source_file_name())

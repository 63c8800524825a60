"""Scratch storage and intermediate results that tolerate executor loss."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gaugeline.storage.folders import Folder, escape_glob

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "GAUGELINE_SCRATCH"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which is required except in local mode.

    Local mode falls back to the `GAUGELINE_SCRATCH` environment variable, then to a directory in the warehouse.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return (
        os.environ.get(LOCAL_SCRATCH_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    return Folder.at(spark, new_location(spark, prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    Like `checkpoint()`, this truncates the lineage. Parquet also provides size statistics and column pruning.
    """
    spark = rows.sparkSession
    location = new_location(spark, "intermediate")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(escape_glob(location))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )

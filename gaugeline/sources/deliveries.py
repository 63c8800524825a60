"""Materialize file delivery logs as files in a folder, so that the file jobs can replay recorded traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, min_by

from gaugeline.sources.batch_files import write_batch_files
from gaugeline.storage.folders import (
    FileEntry,
    encode_name,
    for_each_file,
    for_each_row,
)
from gaugeline.storage.scratch import create_scratch_folder


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the content of the latest delivery for each file name."""
    return deliveries_df.groupBy("file_name").agg(
        max_by("content", "arrived_at").alias("content")
    )


def get_earliest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the content of the earliest delivery for each file name."""
    return deliveries_df.groupBy("file_name").agg(
        min_by("content", "arrived_at").alias("content")
    )


class DropFolder:
    """A scratch folder private to this run and written by executors. Deliveries overwrite files with the same name."""

    def __init__(self, spark: SparkSession):
        self.folder = create_scratch_folder(spark, "deliveries").create()

    def deliver_text(self, files_df: DataFrame) -> "DropFolder":
        """Write each row's `content` to a file named by its `file_name`, which must be unique."""
        folder = self.folder
        for_each_row(
            files_df.select("file_name", "content"),
            lambda file_name, content: folder.write_text(
                encode_name(file_name), content
            ),
        )
        return self

    def deliver_parquet(self, wide_df: DataFrame) -> "DropFolder":
        """Write one Parquet file per `file_name`."""
        write_batch_files(wide_df, self.folder)
        return self

    def discard(self, files_df: DataFrame) -> None:
        """Delete the listed files from this folder, skipping entries that do not match a file delivered here."""
        folder = self.folder

        def delete_if_delivered(entry: FileEntry) -> None:
            if "/" not in entry.stored_name and folder.holds(entry):
                folder.system.delete_file(f"{folder.path}/{entry.stored_name}")

        for_each_file(files_df, delete_if_delivered)

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    transform,
    translate,
    when,
)

from gaugeline.operators.joins import join_salted_lookup
from gaugeline.sources.tables import get_table_path
from gaugeline.storage.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but drop rows with a null `doc_id`, for operators that reference documents by id."""
    return select_texts(docs).filter(col("doc_id").isNotNull())


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` in a form that stops the optimizer from inlining an expensive `value` into a loop."""
    return transform(array(value), func)[0]


def assign_fold(num_folds: int) -> Column:
    """Return a fold index below `num_folds` that depends only on `doc_id`, for holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds


def split_by_id_descending(df: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split rows into at most `max_batches` similarly sized `doc_id` ranges, in descending order with nulls last."""
    doc_id = col("doc_id")
    quantiles = df.agg(
        percentile_approx(
            doc_id, [k / max_batches for k in range(max_batches, 0, -1)], 1000
        )
    ).first()[0]
    batches, remaining_df = [], df
    for bound in sorted(set(quantiles or ()), reverse=True)[1:]:
        batches.append(remaining_df.filter(doc_id > bound))
        remaining_df = df.filter((doc_id <= bound) | doc_id.isNull())
    return [*batches, remaining_df]


def join_with_salting(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table with one row per key, salting skewed keys."""
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    return join_salted_lookup(
        df, materialize(key_counts.join(lookup_df, key, how)), [key], "_rows"
    ).drop("_rows")


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `rejected_df`, preserving all columns. Rows with a null id are kept.

    The ids are materialized first so that Spark knows their size and can choose between a broadcast and a shuffle join.
    """
    rejected_ids = materialize(rejected_df.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null `doc_id`. Only rows with duplicate ids go through `dropDuplicates`."""
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter(col("count") > 1).select("doc_id"))
    is_duplicate = docs["doc_id"] == duplicate_ids["doc_id"]
    deduplicated_df = docs.join(
        duplicate_ids, is_duplicate, "left_semi"
    ).dropDuplicates(["doc_id"])
    return docs.join(duplicate_ids, is_duplicate, "left_anti").union(deduplicated_df)

"""Incremental state stored as immutable bucketed Parquet segments, with a journal that records the committed ones.

All segments of a store are bucketed and sorted by the same key, so Spark joins and merges them without shuffling
the stored data. A segment is visible only once its journal row is written; a job that fails earlier has no effect.
A store supports one writer at a time and is append-only: nothing is ever overwritten or deleted.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gaugeline.storage.folders import escape_glob
from gaugeline.storage.scratch import create_empty_df

JOURNAL_SCHEMA = (
    "number int, name string, buckets int, batch string, level int, replaces string"
)


class Segment(NamedTuple):
    """A journal row. `replaces` holds the names of the segments that were merged into this one, space-separated."""

    number: int
    name: str
    buckets: int
    batch: str
    level: int
    replaces: str


class SegmentStore:
    """A store of segments at `location`, bucketed by the first column of `schema`.

    `buckets` applies only to a new store and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._ddl = schema
        self._schema = StructType.fromDDL(schema)
        self._key = self._schema.names[0]
        self.journal = self._read_journal()
        num_buckets = self.journal[0].buckets if self.journal else buckets
        self.buckets = num_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def live(self) -> list[Segment]:
        """Return the segments that have not been replaced by a merge, oldest first."""
        replaced = {
            name for segment in self.journal for name in segment.replaces.split()
        }
        return [segment for segment in self.journal if segment.name not in replaced]

    def of_batch(self, batch: str) -> Segment | None:
        return next(
            (
                segment
                for segment in self.journal
                if segment.level == 0 and segment.batch == batch
            ),
            None,
        )

    def path(self, segment: Segment, subdir: str) -> str:
        return f"{self._location}/{segment.name}/{subdir}"

    def write(
        self, df: DataFrame, batch: str = "", merging: Sequence[Segment] = ()
    ) -> Segment:
        """Write `df` as the next segment, one level above those in `merging`. Call `commit` to make it visible."""
        level = max((source.level + 1 for source in merging), default=0)
        replaces = " ".join(source.name for source in merging)
        segment = Segment(
            len(self.journal),
            f"segment_{uuid4().hex}",
            self.buckets,
            batch,
            level,
            replaces,
        )
        writer = (
            df.select(*self._schema.names).repartition(self.buckets, self._key).write
        )
        writer = writer.bucketBy(self.buckets, self._key).sortBy(self._key)
        writer.saveAsTable(segment.name, "parquet", path=self.path(segment, "rows"))
        self._forget(segment.name)
        return segment

    def commit(self, segment: Segment) -> None:
        columns = (lit(value).alias(name) for name, value in segment._asdict().items())
        self._spark.range(0, 1, 1, 1).select(*columns).write.parquet(
            f"{self._location}/journal", "append"
        )
        self.journal.append(segment)

    def read(self, segment: Segment) -> DataFrame:
        """Read a segment via a short-lived external table, since Spark gets bucketing metadata only from the catalog."""
        table_name = f"scan_{uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({self._ddl}) USING parquet "
            f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self.buckets} BUCKETS LOCATION :folder",
            {"folder": self.path(segment, "rows")},
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._forget(table_name)

    def read_all(self) -> DataFrame:
        """Return the union of all live segments, without bucketing.

        Spark 4.1 wrongly treats a union of bucketed Parquet scans as bucketed, which makes aggregations incorrect.
        `coalesce` merges no partitions here; it only hides the bucketing from the planner.
        """
        scans = (
            self.read(segment).coalesce(self.buckets + 1) for segment in self.live()
        )
        return reduce(
            DataFrame.union, scans, create_empty_df(self._spark, self._schema)
        )

    def _forget(self, table_name: str) -> None:
        """Drop an external table from the catalog, leaving its files in place."""
        self._spark.sql(f"DROP TABLE {table_name}")

    def _read_journal(self) -> list[Segment]:
        try:
            rows = (
                self._spark.read.schema(JOURNAL_SCHEMA)
                .parquet(escape_glob(f"{self._location}/journal"))
                .collect()
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(Segment(*row) for row in rows)

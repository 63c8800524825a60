"""Atomic, idempotent writes to tables of Parquet or JSON files.

Spark writes every change to new `write=<id>` folders. A small commit file then lists the folders that make up
the table, so readers see a consistent snapshot from before or after a write, and a failed write is never
visible. Data files are never overwritten or deleted. A table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gaugeline.storage.folders import Folder, Location
from gaugeline.storage.scratch import create_empty_df

COMMITS, VIEWS = "_commits", "_views"
LATEST = "latest"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Auto-compaction settings: appended folders per merge, and the maximum number of times a row is rewritten.
WRITES_PER_MERGE, MAX_MERGES = 16, 3

PartitionValues = Collection[date | str | None]


class Step(NamedTuple):
    """Idempotency key for a write. Numbers must increase monotonically for each name."""

    name: str
    number: int = 0

    @classmethod
    def at(cls, name: str, run_time: datetime) -> "Step":
        """Create a step for a job whose runs are identified by timestamp."""
        return cls(name, (run_time - datetime.min) // datetime.resolution)

    @property
    def moment(self) -> datetime:
        """The timestamp that was passed to `at`."""
        return datetime.min + self.number * datetime.resolution


@dataclass(frozen=True)
class Commit:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_written: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _build_write_prefix(merge_level: int) -> str:
    return "m" * merge_level + "w"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A table backed by a commit log. `partitions` arguments are values of the first `partition_by` column.

    `schema` applies until the first write; afterwards the committed schema takes precedence. Rows are shuffled by
    the partition columns before writing. Disable `rebalance` to skip this for tables with few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        write_options: Mapping[str, str | int] | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.partition_by = tuple(partition_by)
        self._declared_schema = schema
        self._format = file_format
        self._write_options = dict(write_options or {})
        self._rebalance = rebalance
        self._commits = self.folder / COMMITS
        self._known = Commit()

    @property
    def schema(self) -> StructType:
        committed_schema = self._current().schema
        if committed_schema is None and self._declared_schema is None:
            raise FileNotFoundError(f"No table has been written at {self.folder.uri}")
        return (
            StructType.fromJson(committed_schema)
            if committed_schema
            else self._declared_schema
        )

    def has_files(self) -> bool:
        return bool(self._current().folders)

    def steps(self) -> dict[str, int]:
        """Return the highest applied number for each step name."""
        return dict(self._current().steps)

    def has_applied(self, step: Step) -> bool:
        return self._current().steps.get(step.name, -1) >= step.number

    def uris(self) -> list[str]:
        """Return the URIs of the folders in the current snapshot."""
        return [(self.folder / name).uri for name in self._current().folders]

    def retired_uris(self) -> list[str]:
        """Return the URIs of folders used only by older snapshots. They can be deleted once no query is reading them."""
        current = self._current()
        historical = {
            name
            for number in range(1, current.number)
            for name in self._load(number).folders
        }
        return [
            (self.folder / name).uri
            for name in sorted(historical - {*current.folders, *current.last_written})
        ]

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(
            {
                name.partition("/")[0].partition("=")[2]
                for name in self._current().folders
            }
        )

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the given partitions. Later writes do not affect the result."""
        folders = self._current().folders
        return self._scan(
            folders if partitions is None else self._within(folders, partitions),
            self.schema,
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows added by the most recent write."""
        return self._scan(self._current().last_written, self.schema)

    def select_sql(self) -> str:
        """Build a SQL query that reads the current snapshot."""
        folders = self._current().folders
        columns = ", ".join(
            f"CAST({column.name if folders else 'NULL'} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.schema
        )
        if not folders:
            return f"SELECT {columns} LIMIT 0"
        pattern = f"{self.folder.pattern}/{{{','.join(folders)}}}"
        return f"SELECT {columns} FROM {self._format}.`{pattern}` WITH (basePath = {quote_sql_string(self.folder.uri)})"

    def show_as(self, view_name: str) -> None:
        """Register the table as a catalog view. Any writer that shares the catalog refreshes the view on commit."""
        (self.folder / VIEWS).write_text(view_name, "")
        self._point(view_name)

    def append(self, df: DataFrame, step: Step | None = None) -> "Table":
        return self.replace(df, step, partitions=())._merge_small_writes()

    def replace(
        self,
        df: DataFrame,
        step: Step | None = None,
        partitions: PartitionValues | None = None,
        expected_rows: int | None = None,
    ) -> "Table":
        """Drop the given partitions (all by default) and add `df` in one commit, unless `step` was already applied.

        If `expected_rows` is set, the written row count is validated first. A mismatch raises without committing.
        """
        if step and self.has_applied(step):
            return self
        base = self._current()
        removed = set(
            base.folders
            if partitions is None
            else self._within(base.folders, partitions)
        )
        added = self._write(df)
        if (
            expected_rows is not None
            and (actual_rows := self._scan(added, df.schema).count()) != expected_rows
        ):
            raise RuntimeError(
                f"Wrote {actual_rows} rows to {self.folder.uri} instead of {expected_rows}"
            )
        folders = [name for name in base.folders if name not in removed] + added
        self._commit(
            replace(
                base, schema=df.schema.jsonValue(), folders=folders, last_written=added
            ),
            step,
        )
        return self

    def compact(self, min_writes: int = 2) -> "Table":
        """Compact each partition that has at least `min_writes` write folders into one. The data is unchanged."""
        base = self._current()
        write_counts = Counter(name.rpartition("/")[0] for name in base.folders)
        to_compact = {
            name
            for name in base.folders
            if write_counts[name.rpartition("/")[0]] >= min_writes
        }
        return self._merge(sorted(to_compact), MAX_MERGES)

    def record(self, step: Step) -> None:
        """Mark a step as applied without changing any data."""
        if not self.has_applied(step):
            self._commit(self._current(), step)

    def _current(self) -> Commit:
        """Return the latest commit. The `LATEST` pointer may be stale, so always check for newer commit files."""
        number = self._known.number or (
            int(self._commits.read_text(LATEST)) if self._commits.has(LATEST) else 0
        )
        while self._commits.has(_commit_file_name(number + 1)):
            number += 1
        if number != self._known.number:
            self._known = self._load(number)
        return self._known

    def _load(self, number: int) -> Commit:
        return Commit(**json.loads(self._commits.read_text(_commit_file_name(number))))

    def _commit(self, state: Commit, step: Step | None) -> None:
        state = replace(
            state,
            number=state.number + 1,
            steps=state.steps | dict([step] if step else []),
        )
        if self._commits.has(_commit_file_name(state.number)):
            raise RuntimeError(f"Another writer changed {self.folder.uri} meanwhile")
        self._commits.write_text(
            _commit_file_name(state.number), json.dumps(asdict(state))
        )
        self._commits.write_text(LATEST, str(state.number))
        self._known = state
        for view in (self.folder / VIEWS).files():
            if self.spark.catalog.tableExists(view.stored_name):
                self._point(view.stored_name)

    def _point(self, view_name: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {self.select_sql()}")

    def _merge_small_writes(self) -> "Table":
        """Run tiered compaction: merge a partition's folders once it has `WRITES_PER_MERGE` at the same merge level.

        This keeps the folder count low, and therefore the commit files small, as appends accumulate.
        """
        for level in range(MAX_MERGES):
            candidates = [
                name
                for name in self._current().folders
                if f"write={_build_write_prefix(level)}" in name
            ]
            counts = Counter(name.rpartition("/")[0] for name in candidates)
            self._merge(
                [
                    name
                    for name in candidates
                    if counts[name.rpartition("/")[0]] >= WRITES_PER_MERGE
                ],
                level + 1,
            )
        return self

    def _merge(self, folders: list[str], merge_level: int) -> "Table":
        if folders:
            base = self._current()
            added = self._write(self._scan(folders, self.schema), merge_level)
            self._commit(
                replace(base, folders=sorted(set(base.folders) - set(folders)) + added),
                None,
            )
        return self

    def _write(self, df: DataFrame, merge_level: int = 0) -> list[str]:
        """Write `df` to new folders and return their paths relative to the table root."""
        write_id = f"{_build_write_prefix(merge_level)}{uuid4().hex}"
        if not self.partition_by:
            df.write.options(**self._write_options).save(
                (self.folder / f"write={write_id}").uri, self._format
            )
            return [f"write={write_id}"]
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        balanced_df = (
            df.hint("rebalance", *self.partition_by) if self._rebalance else df
        )
        writer = balanced_df.withColumn("write", lit(write_id)).write.options(
            **self._write_options
        )
        writer.partitionBy(*self.partition_by, "write").save(
            self.folder.uri, self._format, "append"
        )
        parents = self.folder.subfolders()
        for _ in self.partition_by[1:]:
            parents = [
                f"{parent}/{name}"
                for parent in parents
                for name in (self.folder / parent).subfolders()
            ]
        return [
            name
            for name in (f"{parent}/write={write_id}" for parent in parents)
            if self.folder.has(name)
        ]

    def _within(self, folders: list[str], partitions: PartitionValues) -> list[str]:
        labels = (NULL_PARTITION if value is None else value for value in partitions)
        partition_dirs = {f"{self.partition_by[0]}={label}" for label in labels}
        return [name for name in folders if name.partition("/")[0] in partition_dirs]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        uris = [(self.folder / name).pattern for name in folders]
        df = self.spark.read.load(
            uris, self._format, schema, basePath=self.folder.uri, mode="FAILFAST"
        )
        return df.select(*schema.names)


def find_tables(spark: SparkSession, home: Location) -> Iterator[Table]:
    """Recursively yield every table with a commit log at or under `home`."""
    folder = Folder.at(spark, home)
    if folder.has(COMMITS):
        yield Table(spark, folder)
    else:
        for name in folder.subfolders():
            yield from find_tables(spark, folder / name)

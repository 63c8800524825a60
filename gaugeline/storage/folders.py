"""File system operations that Spark has no API for: listing, copying and moving files by name."""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode, when
from pyspark.sql.pandas.types import from_arrow_schema

URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?P<host>//[^/]*)?(?P<path>/.*|)"
)
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Characters that would make Spark skip a file as hidden or incomplete, or try to decompress it.
SPARK_RESERVED_NAME_PATTERN = re.compile(
    r"^[._]|\.(?=(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)$)", re.IGNORECASE
)
# Characters that are always escaped: all ASCII except letters, digits, `_`, `.`, `~` and `-`.
UNSAFE_CHAR_PATTERN = re.compile(r"[^\w.~\x80-\U0010ffff-]")
MAX_NAME_BYTES = 255
LISTING_PAGE = 10_000
LISTING_SCHEMA = pa.schema(
    [("stored_name", pa.string()), ("size", pa.int64()), ("modified_ns", pa.int64())]
)


class FileEntry(NamedTuple):
    """File metadata captured at listing time, identifying one version of a file."""

    stored_name: str
    size: int
    modified_ns: int


def encode_name(name: str) -> str:
    """Percent-encode a file name to prevent path traversal and keep it visible to Spark. Safe names are unchanged.

    Not every host supports non-ASCII file names, so those are escaped too, unless that makes the name too long.
    """

    def percent_encode(match: re.Match) -> str:
        return f"%{ord(match[0]):02X}"

    safe_name = SPARK_RESERVED_NAME_PATTERN.sub(
        percent_encode, UNSAFE_CHAR_PATTERN.sub(percent_encode, name or "\0")
    )
    ascii_name = quote(safe_name, safe="%")
    return ascii_name if len(ascii_name) <= MAX_NAME_BYTES else safe_name


def decode_name(stored_name: str) -> str:
    return unquote(stored_name).replace("\0", "")


def decode_name_column(stored_name: Column) -> Column:
    """Column expression equivalent of `decode_name`."""
    escaped = replace(
        regexp_replace(stored_name, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
    )
    return when(
        stored_name.contains("%"), replace(url_decode(escaped), lit("\0"))
    ).otherwise(stored_name)


def source_file_name() -> Column:
    """Return each row's source file name, decoded twice because Spark URL-encodes the stored name again."""
    return decode_name_column(decode_name_column(col("_metadata.file_name")))


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def _is_visible_match(stored_name: str, pattern: str) -> bool:
    return not stored_name.startswith((".", "_")) and fnmatchcase(
        decode_name(stored_name), pattern
    )


@dataclass(frozen=True)
class Folder:
    """A directory accessed by Spark via `uri`, and by Python code (driver or executor) via `system` and `path`."""

    uri: str
    system: fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: Folder | str | os.PathLike) -> Folder:
        """Resolve a location as Spark would, using the cluster's default file system if it has no scheme."""
        if isinstance(location, Folder):
            return location
        uri = os.fspath(location).rstrip("/")
        if not URI_PATTERN.fullmatch(uri):
            default_fs = URI_PATTERN.fullmatch(
                spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
            )
            uri = f"{default_fs['scheme']}:{default_fs['host'] or ''}{os.path.abspath(uri)}"
        scheme, host, path = URI_PATTERN.fullmatch(uri).groups("")
        if scheme == "file":
            return cls(uri, fs.LocalFileSystem(), path)
        return cls(
            uri,
            *fs.FileSystem.from_uri(
                f"{ARROW_SCHEMES.get(scheme, scheme)}:{host}{quote(path)}"
            ),
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self.system, f"{self.path}/{name}")

    @property
    def pattern(self) -> str:
        """The folder's URI, glob-escaped for Spark's readers."""
        return escape_glob(self.uri)

    @property
    def is_mounted(self) -> bool:
        return isinstance(self.system, fs.LocalFileSystem)

    def create(self) -> Folder:
        self.system.create_dir(self.path)
        return self

    def has(self, name: str) -> bool:
        return (
            self.system.get_file_info(f"{self.path}/{name}").type
            != fs.FileType.NotFound
        )

    def holds(self, entry: FileEntry) -> bool:
        """Return whether the file still exists with the size and modification time it was listed with."""
        info = self.system.get_file_info(f"{self.path}/{entry.stored_name}")
        return info.is_file and (info.size, info.mtime_ns) == (
            entry.size,
            entry.modified_ns,
        )

    def _children(self) -> list[fs.FileInfo]:
        file_infos = self.system.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )
        return [
            info for info in file_infos if not info.base_name.startswith((".", "_"))
        ]

    def subfolders(self) -> list[str]:
        return sorted(info.base_name for info in self._children() if not info.is_file)

    def files(self, pattern: str = "*") -> Iterator[FileEntry]:
        """List non-hidden files matching a case-sensitive glob, including empty files, in arbitrary order."""
        if self.is_mounted:
            return self.entries(self.mounted_names(pattern))
        files = (
            info
            for info in self._children()
            if info.is_file and _is_visible_match(info.base_name, pattern)
        )
        return (FileEntry(info.base_name, info.size, info.mtime_ns) for info in files)

    def mounted_names(self, pattern: str) -> Iterator[str]:
        """Lazily yield the names of a mounted folder's `files`, without fetching per-file metadata."""
        if os.path.isdir(self.path):
            with os.scandir(self.path) as children:
                yield from (
                    child.name
                    for child in children
                    if _is_visible_match(child.name, pattern) and child.is_file()
                )

    def entries(self, names: Iterable[str]) -> Iterator[FileEntry]:
        """Yield a `FileEntry` for each named file that still exists."""
        for name in names:
            if (info := self.system.get_file_info(f"{self.path}/{name}")).is_file:
                yield FileEntry(name, info.size, info.mtime_ns)

    def open(self, name: str) -> pa.NativeFile:
        return self.system.open_input_file(f"{self.path}/{name}")

    @contextmanager
    def publish(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success, so readers never see a partial file."""
        temp_path = f"{self.create().path}/.{uuid4().hex}.part"
        with self.system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self.system.move(temp_path, f"{self.path}/{name}")

    def read_text(self, name: str) -> str:
        with self.open(name) as stream:
            return stream.read().decode()

    def write_text(self, name: str, text: str) -> None:
        with self.publish(name) as stream:
            stream.write(text.encode())

    def copy(self, name: str, target: Folder) -> None:
        with self.open(name) as source, target.publish(name) as destination:
            shutil.copyfileobj(source, destination, 1 << 20)

    def move(self, name: str, target: Folder) -> None:
        if not self.system.equals(target.system):
            raise ValueError(
                f"{self.uri} and {target.uri} must lie on the same file system"
            )
        self.system.move(f"{self.path}/{name}", f"{target.create().path}/{name}")


Location = Folder | str | os.PathLike


def list_files(spark: SparkSession, folder: Folder, pattern: str = "*") -> DataFrame:
    """Return the folder's `files` as a DataFrame. The listing runs on executors each time it is evaluated.

    For a mounted folder, one task pages through the names, and sizes and modification times are fetched in parallel.
    Other file systems include that metadata in the listing, which Arrow returns all at once.
    """

    def to_record_batches(entries: Iterator[FileEntry]) -> Iterator[pa.RecordBatch]:
        while page := list(islice(entries, LISTING_PAGE)):
            yield pa.record_batch(list(map(list, zip(*page))), LISTING_SCHEMA)

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = folder.mounted_names(pattern)
        while page := list(islice(names, LISTING_PAGE)):
            yield pa.record_batch({"stored_name": page})

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            folder.entries(
                name for batch in batches for name in batch["stored_name"].to_pylist()
            )
        )

    seed_df = spark.range(0, 1, 1, 1)
    schema = from_arrow_schema(LISTING_SCHEMA)
    if not folder.is_mounted:
        return seed_df.mapInArrow(
            lambda _: to_record_batches(folder.files(pattern)), schema
        )
    return spread(seed_df.mapInArrow(list_names, "stored_name string")).mapInArrow(
        fetch_metadata, schema
    )


def spread(files: DataFrame) -> DataFrame:
    """Repartition across all cores. The rows are small but expensive to process, which Spark cannot estimate."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, *files.columns
    )


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call `action(**row)` for each row on the executors. Tasks can be retried, so `action` must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(**row)
        yield from ()

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def for_each_file(files: DataFrame, action: Callable[[FileEntry], None]) -> None:
    for_each_row(
        spread(files.select(*FileEntry._fields)), lambda **row: action(FileEntry(**row))
    )

"""A versioned Parquet table with atomic commits and snapshot isolation.

Spark can't update Parquet in place, and a plain append exposes its files one at a time. Each
commit is therefore a regular Spark write to a new folder, followed by a small manifest that
lists the folders in the new table version::

    data/write=<version>-<compaction level>-<uuid>/part=<partition>/*.parquet
    versions/0000000007.json

A job that fails before writing the manifest leaves the table unchanged. Files are never
overwritten or deleted, so a DataFrame stays pinned to the version it was read from.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, desc, lit, rank, substring_index, when
from pyspark.sql.types import StructField, StructType

from starsift.schemas import STRING, columns
from starsift.sources import files
from starsift.sources.layout import PARTITION, UNPARTITIONED, Layout

_WRITE_ID = "write"
# Each imported file is tracked as a folder: this prefix plus its path relative to the import root.
_IMPORTED = "adopted"
# Partition name suffix for folders that isolate rows likely to be updated again.
_ISOLATED_SUFFIX = "~apart"
# Columns that together identify the folder containing a row.
FOLDER_COLUMNS = (_WRITE_ID, PARTITION, _IMPORTED)

# A subset of a table's folders, from ``scope_of`` or ``scope_holding``. None means all folders.
PartitionScope = Collection[str] | None


class TransactionId(NamedTuple):
    """Idempotency key for a commit. Numbers must increase monotonically for each writer."""

    writer: str
    number: int = 0


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer has committed to the table since this writer read it."""


@dataclasses.dataclass(frozen=True)
class _Version:
    schema: StructType
    layout: Layout
    folders: Sequence[str] = ()
    adopted: str | None = None
    last_write: str | None = None
    steps: Mapping[str, int] = dataclasses.field(default_factory=dict)

    def to_json(self) -> str:
        encoded = {"schema": self.schema.jsonValue(), "layout": vars(self.layout)}
        return json.dumps(vars(self) | encoded)

    @classmethod
    def from_json(cls, text: str) -> _Version:
        fields = json.loads(text)
        schema = fields.pop("schema")
        layout = fields.pop("layout")
        return cls(StructType.fromJson(schema), Layout(**layout), **fields)


class Table:
    """A table snapshot, as of when this instance was opened, refreshed or last committed."""

    def __init__(
        self, spark: SparkSession, path: str, version_number: int | None = None
    ):
        self.spark, self.path = spark, path
        if version_number is None:
            manifests = files.list_names(spark, f"{path}/versions")
            version_number = (
                int(manifests[-1].removesuffix(".json")) if manifests else 0
            )
        self._number = version_number
        self._version = self._load() if version_number else None

    @property
    def number(self) -> int:
        """The version number, which can be used to reopen this snapshot."""
        return self._number

    @property
    def exists(self) -> bool:
        return self._version is not None

    @property
    def is_new(self) -> bool:
        """Whether the table has been created but has had no writes or imports."""
        return not (self._current.last_write or self._current.adopted)

    @property
    def schema(self) -> StructType:
        return self._current.schema

    @property
    def layout(self) -> Layout:
        return self._current.layout

    def refresh(self) -> None:
        """Load the latest version, including commits from other writers."""
        previous_number = self._number
        while files.exists(self.spark, self._version_path(self._number + 1)):
            self._number += 1
        if self._number > previous_number:
            self._version = self._load()

    def last_step(self, writer: str) -> int | None:
        """Return the writer's last committed transaction number, or None if it has none."""
        return self._version.steps.get(writer) if self.exists else None

    def has_applied(self, txn_id: TransactionId | None) -> bool:
        """Return whether the transaction has already been committed."""
        last_committed = self.last_step(txn_id.writer) if txn_id else None
        return last_committed is not None and txn_id.number <= last_committed

    def read(self, scope: PartitionScope = None) -> DataFrame:
        """Read the folders in ``scope``, or the whole table by default."""
        return self._live_rows(scope, self.schema).select(self.schema.names)

    def read_with_partition(self) -> DataFrame:
        """Read all rows with their partition name. Filters on that column prune partitions."""
        df = self._live_rows(None, self.schema)
        partition_name = substring_index(PARTITION, _ISOLATED_SUFFIX, 1)
        return df.select(*self.schema.names, partition_name.alias(PARTITION))

    def read_with_folder(self) -> DataFrame:
        """Read all rows, including ``FOLDER_COLUMNS``."""
        return self._live_rows(None, self.schema).select(
            *self.schema.names, *FOLDER_COLUMNS
        )

    def read_with_note(self, extra_field: StructField, default: object) -> DataFrame:
        """Read all rows with an extra column from the latest write; older rows get ``default``."""
        df = self._live_rows(None, StructType([*self.schema.fields, extra_field]))
        is_latest = col(_WRITE_ID) == self._current.last_write
        value = when(is_latest, col(extra_field.name)).otherwise(default)
        return df.select(*self.schema.names, value.alias(extra_field.name))

    def scope_of(self, df: DataFrame) -> PartitionScope:
        """Return the folders of the partitions ``df`` maps to, without scanning the table."""
        folders = self._folders(None)
        if (
            not self.layout.column
            or len(folders) <= 1
            or all(map(_is_imported, folders))
        ):
            return None
        # Safe to collect: one value per calendar period or bucket, regardless of row count.
        partitions = {
            name for (name,) in df.select(self.layout.partition()).distinct().collect()
        }
        return [f for f in folders if _is_imported(f) or _partition_of(f) in partitions]

    def scope_holding(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        scope: PartitionScope = None,
        summary: DataFrame | None = None,
    ) -> PartitionScope:
        """Prune a scope to the folders in which ``filter_fn`` matches at least one row.

        If given, ``summary`` (the scope's rows aggregated by ``FOLDER_COLUMNS``) is used instead.
        """
        if len(self._folders(scope)) <= 1:
            return scope
        df = self._scan(scope, self.schema) if summary is None else summary
        matched_df = filter_fn(df).select(*FOLDER_COLUMNS)
        return [
            (
                _imported_name(self._current.adopted, file)
                if file
                else _folder_name(*folder_parts)
            )
            for *folder_parts, file in matched_df.distinct().collect()
        ]

    def create(
        self,
        schema: StructType,
        layout: Layout = UNPARTITIONED,
        adopt: str | None = None,
    ) -> Table:
        """Create the table if it doesn't exist, optionally importing the Parquet at ``adopt``.

        Imported files are referenced in place and never modified. A file's rows are rewritten
        into the table's own folders the first time a commit changes one of them.
        """
        if not self.exists:
            root = files.qualify_path(self.spark, adopt) if adopt else None
            file_uris = (
                self.spark.read.schema(schema).parquet(root).inputFiles()
                if adopt
                else []
            )
            folders = sorted(_imported_name(root, file) for file in file_uris)
            self._publish(_Version(schema.toNullable(), layout, folders, root))
        return self

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add missing columns to the schema. Existing rows aren't rewritten and read as null."""
        missing = [field for field in fields if field.name not in self.schema.names]
        if missing:
            evolved_schema = StructType([*self.schema.fields, *missing])
            self._publish(dataclasses.replace(self._current, schema=evolved_schema))

    def overwrite(self, df: DataFrame, layout: Layout = UNPARTITIONED) -> Table:
        """Overwrite the table's data and schema with ``df``, using the given layout."""
        txns = self._version.steps if self.exists else {}
        self._write(
            _Version(df.schema.toNullable(), layout, steps=txns), layout.gather(df)
        )
        return self

    def append(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append rows. Columns missing from ``df`` read as null."""
        self._write(self._current, self.layout.group(df), txn_id)

    def replace(
        self,
        df: DataFrame,
        scope: PartitionScope = None,
        txn_id: TransactionId | None = None,
        keep: Column | None = None,
        unsettled: Column | bool = False,
    ) -> None:
        """Replace the rows in ``scope`` with ``df``, leaving other folders untouched.

        Existing rows that match ``keep`` are retained, without a shuffle if they are partitioned.
        ``df`` is then written to separate folders, so updating its rows again rewrites less data.
        If the scope includes imported files, all rows are shuffled, and those that match
        ``unsettled`` are isolated instead, whether new or retained.
        """
        layout = self.layout
        retained_df = None if keep is None else self.read(scope).filter(keep)
        if retained_df is None:
            df = layout.gather(df)
        elif self._has_adopted(scope):
            df = self._set_apart(layout.group(df.unionByName(retained_df)), unsettled)
        else:
            df = self._set_apart(layout.group(df)).unionByName(layout.mark(retained_df))
        self._write(self._without(scope), df, txn_id)

    def update(
        self, func: Callable[[DataFrame], DataFrame], scope: PartitionScope = None
    ) -> None:
        """Rewrite ``scope`` with a row-wise transform. Only imported rows need repartitioning."""
        apply_layout = (
            self.layout.group if self._has_adopted(scope) else self.layout.mark
        )
        self._write(self._without(scope), apply_layout(func(self.read(scope))))

    def merge_small_writes(self, fan_in: int = 8) -> None:
        """Compact a partition's folders whenever ``fan_in`` of them share a compaction level.

        Tiered compaction keeps both the folder count and write amplification logarithmic in the
        number of commits.
        """
        for level in count():
            managed = [
                folder for folder in self._folders(None) if not _is_imported(folder)
            ]
            counts = Counter(_partition_of(f) for f in managed if _level_of(f) == level)
            scope = [
                f
                for f in managed
                if counts[_partition_of(f)] >= fan_in and _level_of(f) <= level
            ]
            if not scope:
                return
            self._write(
                self._without(scope),
                self.layout.group(self.read(scope)),
                level=level + 1,
            )

    def unused_paths(self) -> list[str]:
        """Return write paths that are uncommitted or referenced only by earlier versions."""
        active_writes = {folder.partition("/")[0] for folder in self._current.folders}
        all_writes = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_writes
            if name not in active_writes
        ]

    @property
    def _current(self) -> _Version:
        if self._version is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._version

    def _folders(self, scope: PartitionScope) -> Collection[str]:
        return self._current.folders if scope is None else scope

    def _without(self, scope: PartitionScope) -> _Version:
        remaining_folders = sorted(
            set(self._current.folders) - set(self._folders(scope))
        )
        return dataclasses.replace(self._current, folders=remaining_folders)

    def _has_adopted(self, scope: PartitionScope) -> bool:
        return any(map(_is_imported, self._folders(scope)))

    def _set_apart(self, df: DataFrame, condition: Column | bool = True) -> DataFrame:
        if not self.layout.column:
            return df
        suffix = when(lit(condition), _ISOLATED_SUFFIX).otherwise("")
        return df.withColumn(PARTITION, concat(PARTITION, suffix))

    def _live_rows(self, scope: PartitionScope, schema: StructType) -> DataFrame:
        df = self._scan(scope, schema)
        writes = {folder.partition("/")[0] for folder in self._folders(scope)}
        if not self.layout.key or len(writes) <= 1:
            return df
        write_rank = rank().over(
            Window.partitionBy(*self.layout.key).orderBy(desc(_WRITE_ID))
        )
        return df.withColumn("_age", write_rank).filter(col("_age") == 1)

    def _scan(self, scope: PartitionScope, schema: StructType) -> DataFrame:
        folder_fields = columns(
            **dict.fromkeys((_IMPORTED, _WRITE_ID, PARTITION), STRING)
        )
        read_schema = StructType(schema.fields + folder_fields)

        def read_parquet(base_path: str, relative_paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(read_schema)
            reader = (
                reader.option("basePath", base_path) if any(relative_paths) else reader
            )
            return reader.parquet(*[base_path + path for path in relative_paths])

        folders = self._folders(scope)
        managed = [f"/{folder}" for folder in folders if not _is_imported(folder)]
        imported = [
            folder.removeprefix(_IMPORTED) for folder in folders if _is_imported(folder)
        ]
        if not imported:
            return read_parquet(f"{self.path}/data", managed)
        df = read_parquet(self._current.adopted, imported).withColumn(
            _IMPORTED, col("_metadata.file_path")
        )
        return (
            read_parquet(f"{self.path}/data", managed).unionByName(df)
            if managed
            else df
        )

    def _write(
        self,
        base: _Version,
        df: DataFrame,
        txn_id: TransactionId | None = None,
        level: int = 0,
    ) -> None:
        if self.has_applied(txn_id):
            return
        _check_types(df.schema, base.schema)
        write_id = f"{self._number + 1:010d}-{level}-{uuid.uuid4().hex}"
        folder = _folder_name(write_id)
        output_path = f"{self.path}/data/{folder}"
        if base.layout.column:
            sorted_df = df.sortWithinPartitions(PARTITION, *base.layout.cluster)
            sorted_df.write.partitionBy(PARTITION).parquet(output_path)
            new_folders = [
                f"{folder}/{name}" for name in files.list_names(self.spark, output_path)
            ]
        else:
            df.write.parquet(output_path)
            new_folders = [folder]
        txns = {**base.steps, txn_id.writer: txn_id.number} if txn_id else base.steps
        folders = [*base.folders, *new_folders]
        self._publish(
            dataclasses.replace(base, folders=folders, last_write=write_id, steps=txns)
        )

    def _publish(self, version: _Version) -> None:
        try:
            files.create_text(
                self.spark, self._version_path(self._number + 1), version.to_json()
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(self.path) from error
        self._number, self._version = self._number + 1, version

    def _load(self) -> _Version:
        return _Version.from_json(
            files.read_text(self.spark, self._version_path(self._number))
        )

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"


def _folder_name(write_id: str, partition: str | None = None) -> str:
    return f"{_WRITE_ID}={write_id}" + (
        f"/{PARTITION}={partition}" if partition else ""
    )


def _imported_name(root: str, file_uri: str) -> str:
    root_path, path = (
        unquote(urlsplit(uri).path) for uri in (quote(root, ":/@"), file_uri)
    )
    return _IMPORTED + path.removeprefix(root_path)


def _is_imported(folder: str) -> bool:
    return folder.startswith(_IMPORTED)


def _partition_of(folder: str) -> str:
    return folder.partition(f"/{PARTITION}=")[2].removesuffix(_ISOLATED_SUFFIX)


def _level_of(folder: str) -> int:
    fields = folder.partition("/")[0].split("-")
    return int(fields[1]) if len(fields) > 1 else 0


def _check_types(source: StructType, target: StructType) -> None:
    """Reject column type mismatches, which would write successfully but fail on read."""
    for name in set(source.names) & set(target.names):
        actual = source[name].dataType.simpleString()
        expected = target[name].dataType.simpleString()
        if actual != expected:
            raise TypeError(f"Column {name} must be {expected}, not {actual}")

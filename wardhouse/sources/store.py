"""A versioned store of Parquet tables with a write-then-publish commit protocol.

Spark cannot safely overwrite files that it is reading, and a load must commit its rows and its
watermark atomically. Every write therefore goes to a new directory, and a small versioned JSON manifest
lists the directories in each slice (partition) of each table. Nothing is modified in place or deleted:
a failed write never reaches the manifest, and earlier versions remain readable.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache, partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardhouse.model import Table
from wardhouse.runtime import NO_SUCCESS_MARKER_OPTIONS, new_scratch_path
from wardhouse.sources.folders import Folder
from wardhouse.sources.tables import conform_to_schema, to_parquet_bytes, scan

# Default slice for rows whose slice expression is null, and for all rows of an unpartitioned table.
NO_SLICE = "none"

# Updating a row rewrites its whole file, so files are capped at this size unless the session overrides it.
ROWS_PER_FILE = 250_000

_ROWS_PER_FILE_SETTING = "spark.sql.files.maxRecordsPerFile"
_SLICE_COLUMN = "slice"
_PLAIN_SUFFIX = ".parquet"


class MissingTable(FileNotFoundError):
    """Raised when a required table does not exist in the store."""


def slice_name_expr(table: Table) -> Column:
    """Return an expression for the name of the slice that each row of ``table`` is stored in."""
    return expr(f"coalesce(CAST({table.slice_by or 'NULL'} AS string), '{NO_SLICE}')")


def collect_slice_names(df: DataFrame, table: Table) -> set[str]:
    """Collect the distinct slice names in ``df``. Slices are months or statuses, so cardinality stays low."""
    return {name for (name,) in df.select(slice_name_expr(table)).distinct().collect()}


def collect_locations(df: DataFrame) -> set[str]:
    """Collect the distinct locations of rows from `TableStore.locate`. The result is bounded by the table's file count."""
    return {location for (location,) in df.select("place").distinct().collect()}


def repartition_by_slice(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance ``df`` by slice to write well-sized files instead of one file per task and slice."""
    return (
        df.withColumn(_SLICE_COLUMN, slice_name_expr(table))
        .hint("rebalance", _SLICE_COLUMN)
        .drop(_SLICE_COLUMN)
    )


@dataclass(frozen=True)
class Draft:
    """An uncommitted write, invisible to readers until it is passed to `TableStore.publish`.

    Attributes:
        folders: The output directory for each slice.
        replaces: The slices to overwrite, or None to overwrite the whole table.
        remainders: The files to retain for each manifest path that has files replaced.
    """

    table: Table
    folders: Mapping[str, str]
    replaces: Collection[str] | None
    remainders: Mapping[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class _TableManifest:
    """The data paths that make up one table.

    Attributes:
        folders: Each slice's directories, or individual files where a directory was partially replaced.
        plain: The path of an externally written Parquet table, which is read in place and never copied.
        replaced: The slices of ``plain`` that have been superseded and are excluded from reads.
    """

    folders: Mapping[str, list[str]] = field(default_factory=dict)
    plain: str | None = None
    replaced: Collection[str] = ()

    def after(self, draft: Draft) -> _TableManifest:
        if draft.replaces is None:
            return _TableManifest(
                {name: [folder] for name, folder in draft.folders.items()}
            )
        folders = {
            name: [
                retained_path
                for path in paths
                for retained_path in draft.remainders.get(path, [path])
            ]
            for name, paths in self.folders.items()
            if name not in draft.replaces
        }
        for name, folder in draft.folders.items():
            folders[name] = [*folders.get(name, ()), folder]
        return _TableManifest(
            folders, self.plain, sorted({*self.replaced, *draft.replaces})
        )


class TableStore:
    """The tables under one location, as of the requested version or the latest version when opened.

    A location with no published versions exposes its existing ``NAME.parquet`` datasets as external tables.
    A store supports one writer at a time. On file systems with atomic, non-overwriting renames, such as HDFS,
    a concurrent writer fails on publish; elsewhere the scheduler must prevent concurrent writes.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        root = Folder(spark, location)
        if not root.exists():
            raise FileNotFoundError(f"There are no tables at {location}")
        self.spark = spark
        self.location = root.location
        self._lock = threading.Lock()
        # Data directories are immutable, so scans and their file listings are safe to cache.
        self._scan = lru_cache(maxsize=32)(partial(scan, spark))
        self._versions = Folder(spark, f"{self.location}/_versions")
        versions = [
            int(name.removesuffix(".json"))
            for name in self._versions.names()
            if name.endswith(".json")
        ]
        self.version = max(versions, default=0) if version is None else version
        if self.version:
            snapshot = json.loads(
                self._versions.read_file(_version_file_name(self.version))
            )
            self._tables = {
                name: _TableManifest(**manifest)
                for name, manifest in snapshot["tables"].items()
            }
            self.progress: Mapping[str, int] = snapshot["progress"]
        else:
            self._tables = {
                name.removesuffix(_PLAIN_SUFFIX): _TableManifest(
                    plain=f"{self.location}/{name}"
                )
                for name in root.names()
                if name.endswith(_PLAIN_SUFFIX)
            }
            self.progress = {}

    @classmethod
    def open_or_create(cls, spark: SparkSession, location: str) -> TableStore:
        """Open the store at ``location``, creating an empty one if it does not exist."""
        Folder(spark, location).create()
        return cls(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in shared scratch space."""
        return cls.open_or_create(spark, new_scratch_path(spark, label))

    def branch(self, location: str | None = None) -> TableStore:
        """Create a shallow clone of this store without copying data or modifying the source."""
        clone = TableStore.open_or_create(
            self.spark, location or new_scratch_path(self.spark, "branch")
        )
        if clone._tables:
            raise FileExistsError(f"There are tables at {clone.location} already")
        clone._advance(self._tables, self.progress)
        return clone

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def written_slices(self, table: Table) -> list[str]:
        """List the table's slices that have their own directories in the manifest."""
        return sorted(self._tables.get(table.name, _TableManifest()).folders)

    def require(self, *tables: Table) -> None:
        """Raise `MissingTable` unless the store has all of ``tables``."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise MissingTable(f"There is no {' or '.join(missing)} at {self.location}")

    def read(self, table: Table, locations: Collection[str] | None = None) -> DataFrame:
        """Read a table that must exist, optionally limited to ``locations``: slice names or file paths from `locate`."""
        self.require(table)
        return self.read_own(table, locations)

    def read_own(
        self,
        table: Table,
        locations: Collection[str] | None = None,
        after: Draft | None = None,
    ) -> DataFrame:
        """Like `read`, but for the table's writer: a missing table reads as empty, and ``after`` previews a draft."""
        external_df, paths = self._parts(table, locations, after)
        if external_df is None:
            return self._scan(table, *paths)
        return external_df.union(self._scan(table, *paths)) if paths else external_df

    def locate(self, table: Table, slices: Collection[str] | None = None) -> DataFrame:
        """Like `read_own`, but add a ``place`` column: the smallest unit that must be rewritten to update the row.

        This is the row's file path, or its slice name if the row is still in an external table.
        """
        external_df, paths = self._parts(table, slices)
        managed_df = self._scan(table, *paths).withColumn(
            "place", expr("_metadata.file_path" if paths else "''")
        )
        return (
            managed_df
            if external_df is None
            else external_df.withColumn("place", slice_name_expr(table)).union(
                managed_df
            )
        )

    def read_differing(self, table: Table, other: TableStore) -> DataFrame:
        """Read the files and external table slices that are present in only one of two store versions."""
        manifest, other_manifest = (
            store._tables.get(table.name, _TableManifest()) for store in (self, other)
        )
        own_paths, other_paths = (
            set(store._parts(table, None)[1]) for store in (self, other)
        )
        added, removed = (
            set(self._scan(table, *paths).inputFiles())
            for paths in (own_paths - other_paths, other_paths - own_paths)
        )
        df = self._scan(table, *map(_normalize_file_uri, sorted(added ^ removed)))
        for external_path in {manifest.plain, other_manifest.plain} - {None}:
            is_changed = slice_name_expr(table).isin(
                sorted({*manifest.replaced} ^ {*other_manifest.replaced})
            ) | lit(manifest.plain != other_manifest.plain)
            df = df.union(scan(self.spark, table, external_path).where(is_changed))
        return df

    def _parts(
        self,
        table: Table,
        locations: Collection[str] | None,
        after: Draft | None = None,
    ) -> tuple[DataFrame | None, list[str]]:
        """Resolve ``locations`` to the filtered external table (if any) and the matching store-managed paths."""
        manifest = self._tables.get(table.name, _TableManifest())
        if after:
            manifest = manifest.after(after)
        slices, files = _split_slices_and_files(
            manifest.folders if locations is None else locations
        )
        paths = [
            path
            for name, slice_paths in manifest.folders.items()
            if name in slices
            for path in slice_paths
        ]
        selected_paths = set(paths)
        paths += sorted(
            file
            for file in files
            if file not in selected_paths and _parent_path(file) not in selected_paths
        )
        if manifest.plain is None:
            return None, paths
        external_df = scan(self.spark, table, manifest.plain)
        if locations is not None:
            external_df = external_df.where(
                slice_name_expr(table).isin(sorted(slices - set(manifest.replaced)))
            )
        elif manifest.replaced:
            external_df = external_df.where(
                ~slice_name_expr(table).isin(*manifest.replaced)
            )
        return external_df, paths

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read the rows written for a draft."""
        return self._scan(draft.table, *draft.folders.values())

    def write(
        self, table: Table, df: DataFrame, replaces: Collection[str] | None = ()
    ) -> Draft:
        """Write ``df`` to a new directory. Once published, the draft supersedes the slices and files in ``replaces``."""
        output_dir = self._new_folder(table)
        df = conform_to_schema(df, table)
        partition_columns = [_SLICE_COLUMN] if table.slice_by else []
        if table.slice_by:
            df = df.withColumn(_SLICE_COLUMN, slice_name_expr(table))
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, table.sort_by)
        rows_per_file = (
            int(self.spark.conf.get(_ROWS_PER_FILE_SETTING)) or ROWS_PER_FILE
        )
        writer = df.write.options(
            maxRecordsPerFile=rows_per_file, **NO_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(output_dir, partitionBy=partition_columns or None)

        folders = {NO_SLICE: output_dir}
        if table.slice_by:
            prefix = f"{_SLICE_COLUMN}="
            partition_dirs = [
                name
                for name in Folder(self.spark, output_dir).names()
                if name.startswith(prefix)
            ]
            folders = {
                name.removeprefix(prefix): f"{output_dir}/{name}"
                for name in partition_dirs
            }
        if replaces is None:
            return Draft(table, folders, None)
        slices, files = _split_slices_and_files(replaces)
        return Draft(table, folders, slices, self._remainders(table, files))

    def _remainders(
        self, table: Table, replaced_files: set[str]
    ) -> dict[str, list[str]]:
        manifest_paths = {
            path
            for paths in self._tables.get(table.name, _TableManifest()).folders.values()
            for path in paths
        }
        retained_files = {file: [] for file in replaced_files & manifest_paths}
        for folder in map(_parent_path, replaced_files - manifest_paths):
            if folder not in manifest_paths:
                raise ValueError(f"{folder} is no part of {table.name}")
            if folder not in retained_files:
                files = {
                    f"{folder}/{name}"
                    for name in Folder(self.spark, folder).names()
                    if name[0] not in "._"
                }
                retained_files[folder] = sorted(files - replaced_files)
        return retained_files

    def write_records(
        self,
        table: Table,
        records: Sequence[Mapping[str, object]],
        replacing: str | None = None,
    ) -> Draft:
        """Write a few metadata records without a Spark job, appending to an unpartitioned table or ``replacing`` a slice."""
        folder = Folder(self.spark, self._new_folder(table))
        folder.add_file("records.parquet", to_parquet_bytes(table, records))
        return Draft(
            table,
            {replacing or NO_SLICE: folder.location},
            [replacing] if replacing else [],
        )

    def publish(
        self, *drafts: Draft, progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit the drafts, along with any named consumer offsets in ``progress``."""
        with self._lock:
            manifests = dict(self._tables)
            for draft in drafts:
                manifests[draft.table.name] = manifests.get(
                    draft.table.name, _TableManifest()
                ).after(draft)
            self._advance(manifests, {**self.progress, **(progress or {})})

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table and publish the change."""
        self.publish(self.write(table, df))

    def replace(
        self, table: Table, df: DataFrame, slices: Collection[str] | None = None
    ) -> None:
        """Overwrite the given slices, or the whole table, with ``df`` and publish the change."""
        self.publish(self.write(table, df, slices))

    def compact(
        self,
        table: Table,
        slices: Collection[str] | None = None,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the table, or the given slices, into well-sized files, optionally applying ``transform`` first."""
        df = self.read(table, slices)
        self.replace(
            table,
            repartition_by_slice(transform(df) if transform else df, table),
            slices,
        )

    def _new_folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}/{uuid.uuid4().hex}"

    def _advance(
        self, manifests: dict[str, _TableManifest], progress: Mapping[str, int]
    ) -> None:
        snapshot = {
            "tables": {name: asdict(manifest) for name, manifest in manifests.items()},
            "progress": progress,
        }
        self._versions.add_file(
            _version_file_name(self.version + 1),
            json.dumps(snapshot, indent=1).encode(),
        )
        self.version, self._tables, self.progress = (
            self.version + 1,
            manifests,
            progress,
        )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same version of the store at ``location``. All tables must exist."""
    store = TableStore(spark, location)
    store.require(*tables)
    return [store.read(table) for table in tables]


def _split_slices_and_files(locations: Collection[str]) -> tuple[set[str], set[str]]:
    return {location for location in locations if "/" not in location}, {
        _normalize_file_uri(location) for location in locations if "/" in location
    }


def _normalize_file_uri(uri: str) -> str:
    """Convert a file URI reported by a scan to the format used by `Folder.location`."""
    scheme, authority, path, *_ = urlsplit(uri)
    return f"{scheme}:{'//' if authority else ''}{authority}{unquote(path)}"


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"

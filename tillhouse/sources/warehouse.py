"""A folder of Parquet tables with atomic commits, so readers never see a partial write.

Spark can't overwrite a path that it is reading, and a failed overwrite loses the table. Every write therefore goes to
a new run folder. Only after it succeeds is a small versioned manifest published, listing the table's paths::

    <root>/<table>/run=<id>/[<partition>=<value>/]part-*.parquet
    <root>/<table>/_published/0000000001.json

The manifest also records the committed batches, which makes writes idempotent. Each table supports one writer at a
time. Files are never deleted; ``unused_files`` lists those eligible for cleanup.
"""

from __future__ import annotations

import json
import logging
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, crc32, expr, lit, substring_index
from pyspark.sql.types import StructType

from tillhouse.operators.joins import semi_join, union_all, build_key_range_filter
from tillhouse.schema import DATE, FEEDS, PARTITIONING, SCHEMAS
from tillhouse.sources.files import HadoopFileSystem, literal_path
from tillhouse.sources.plain import create_empty_df, plain_table_path, read_plain_table
from tillhouse.sources.scratch import Scratch, new_scratch_path

log = logging.getLogger(__name__)

_STREAMED_TABLES = {feed.staging_table for feed in FEEDS}


@dataclass(frozen=True)
class Batch:
    """A unit of work committed to a table at most once. A stream uses one name with increasing batch numbers."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    paths: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    # Run folders that added new rows to a staging table, including those no longer part of the table.
    deliveries: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names

    def took(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.name, -1) >= batch.number


def open_source(spark: SparkSession, source: str) -> Warehouse:
    """Open the warehouse that a job only reads from."""
    return Warehouse(spark, source)


def open_target(
    spark: SparkSession, source: str | None, target: str | None
) -> Warehouse:
    """Open the warehouse that a job writes to, falling back to ``source`` for tables it doesn't have yet.

    Without a ``target``, the job is a dry run: writes go to a new folder under the shared checkpoint directory.
    """
    has_separate_source = source is not None and source.rstrip("/") != (
        target or ""
    ).rstrip("/")
    return Warehouse(
        spark,
        target or new_scratch_path(spark),
        Warehouse(spark, source) if has_separate_source else None,
    )


class Warehouse:
    """Manages the tables under ``root``. Unpublished tables are read from ``<table>.parquet`` or from ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._base = base
        self._files = HadoopFileSystem(spark, root)

    def exists(self, name: str) -> bool:
        """Return whether ``read`` would find the table."""
        return self._holder(name) is not None

    def tables(self) -> list[str]:
        """List the names of all readable tables, regardless of which job wrote them."""
        plain_tables = [
            path.removesuffix(".parquet")
            for path in self._files.matching(self.root, "*.parquet")
        ]
        published = [
            path.split("/")[0]
            for path in self._files.matching(self.root, "*/_published")
        ]
        names = {
            *plain_tables,
            *filter(self.exists, SCHEMAS),
            *(name for name in published if self._latest(name).schema),
        }
        return sorted(names.union(self._base.tables() if self._base else ()))

    def is_published(self, name: str) -> bool:
        """Return whether the table exists and was published by a job rather than supplied as plain Parquet."""
        owner = self._holder(name)
        return owner is not None and owner._wrote(name)

    def took(self, name: str, batch: Batch | None) -> bool:
        """Return whether the batch has been committed to the table."""
        return self._latest(name).took(batch)

    def next_batch(self, name: str, batch_name: str) -> Batch:
        """Return the batch that follows the last one committed to the table under ``batch_name``."""
        return Batch(batch_name, self._latest(name).batches.get(batch_name, -1) + 1)

    def took_last(self, name: str, batch: Batch) -> bool:
        """Return whether the batch is the table's most recent commit."""
        return self._latest(name).version == self._latest(name, batch).version + 1

    def read(
        self, name: str, where: Column | None = None, before: Batch | None = None
    ) -> DataFrame:
        """Read the table's latest snapshot, or the snapshot from ``before`` a given batch was committed.

        ``where`` may reference the table's partition column, such as ``order_day``, to prune partitions.
        """
        manifest = self._latest(name, before)
        if manifest.version > 0:
            df = self._scan(name, manifest)
            columns = manifest.columns
        elif self._files.exists(plain_table_path(self.root, name)):
            df = read_plain_table(self.spark, self.root, name)
            columns = df.columns
        elif self._base is not None:
            return self._base.read(name, where)
        else:
            raise LookupError(f"there is no table {name} in {self.root}")
        return (
            df if where is None else _with_partition_column(name, df).filter(where)
        ).selectExpr(*columns)

    def arrivals(self, name: str) -> str:
        """Return a glob pattern for the files that added rows to an input table, covering each row once.

        It matches the plain Parquet table and the writes published so far, excluding rewrites of existing rows.
        """
        owner = self._holder(name)
        if owner is None:
            raise LookupError(f"there is no table {name} in {self.root}")
        # A file stream source rejects a path to a single file, but accepts a glob that matches one.
        deliveries = ",".join(owner._latest(name).deliveries) or "none"
        pattern = (
            f"{name}.parquet,{name}/{{{deliveries}}}"
            if owner._wrote(name)
            else f"{name}.parquet"
        )
        return f"{literal_path(owner.root)}/{{{pattern}}}"

    def paths(self, name: str) -> list[str]:
        """List the folders and files under ``root`` that make up the table's current snapshot."""
        return [f"{self.root}/{name}/{path}" for path in self._latest(name).paths]

    def unused_files(self, name: str) -> list[str]:
        """List files from superseded or aborted writes.

        They are safe to delete once there are no active readers, writers or unfinished batches.
        """
        if not self._wrote(name):
            return []
        active_paths = set(self._latest(name).paths)
        files_df = self.spark.read.load(
            literal_path(f"{self.root}/{name}"), "binaryFile", recursiveFileLookup=True
        )
        files = map(_table_relative_path, files_df.inputFiles())
        return [
            f"{self.root}/{name}/{file}"
            for file in files
            if active_paths.isdisjoint(_path_prefixes(file))
        ]

    def create(self, name: str, schema: StructType) -> bool:
        """Create an empty table if it doesn't exist, and return whether it was created."""
        if self.exists(name):
            return False
        self._publish(name, _Manifest(schema=schema.toNullable().jsonValue()), None)
        return True

    def adopt(self, name: str) -> None:
        """Import a table from plain Parquet or from ``base``, unless it is already published in this warehouse."""
        if not self._wrote(name):
            is_from_base = not self._files.exists(plain_table_path(self.root, name))
            self._add(name, _Manifest(), self.read(name), None, are_new=is_from_base)

    def replace(
        self,
        name: str,
        df: DataFrame,
        batch: Batch | None = None,
        in_order: bool = False,
    ) -> None:
        """Overwrite the table. Set ``in_order`` to skip the shuffle if the rows are already ordered by partition."""
        manifest = self._latest(name)
        if not manifest.took(batch):
            self._add(
                name, replace(manifest, paths=[]), df, batch, in_order, are_new=True
            )

    def append(self, name: str, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to the table, creating it if needed. Columns missing on either side are filled with nulls."""
        if name in _STREAMED_TABLES and self.exists(name):
            self.adopt(name)
        manifest = self._latest(name)
        if manifest.version == 0:
            self.replace(
                name,
                self.read(name).unionByName(df) if self.exists(name) else df,
                batch,
            )
        elif not manifest.took(batch):
            aligned_df = union_all(
                [create_empty_df(self.spark, StructType.fromJson(manifest.schema)), df]
            )
            self._add(name, manifest, aligned_df, batch, are_new=True)

    def fold(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        keep: int = 0,
    ) -> None:
        """Compact all but the table's ``keep`` oldest appends, applying ``transform`` to their rows."""
        self.adopt(name)
        manifest = self._latest(name)
        if not manifest.took(batch):
            recent_df = self._scan(
                name, replace(manifest, paths=manifest.paths[keep:])
            ).select(*manifest.columns)
            self._add(
                name,
                replace(manifest, paths=manifest.paths[:keep]),
                transform(recent_df),
                batch,
            )

    def rewrite(
        self,
        name: str,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite only the files that contain any of the ``keys``, applying ``transform`` to their rows."""
        manifest = self._latest(name)
        if manifest.version == 0:
            self.replace(name, transform(self.read(name)), batch)
        elif not manifest.took(batch):
            table = self._scan(name, manifest)
            files = [_table_relative_path(file) for file in table.inputFiles()]
            matched_files = _find_files_with_keys(table, files, keys)
            existing = self._scan(
                name, replace(manifest, paths=sorted(matched_files))
            ).select(*manifest.columns)
            retained_paths = _exclude_files(manifest.paths, files, matched_files)
            self._add(
                name,
                replace(manifest, paths=retained_paths),
                transform(existing),
                batch,
            )

    def merge(
        self,
        name: str,
        changes: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Materialize the changes, then ``rewrite`` files with matching keys as ``merge_fn(existing, changes)``."""
        if not self.took(name, batch):
            with Scratch(self.spark) as scratch:
                saved_changes = scratch.save(changes)
                self.rewrite(
                    name,
                    saved_changes.select(*key),
                    lambda existing: merge_fn(existing, saved_changes),
                    batch,
                )

    def publish_files(
        self, name: str, write_fn: Callable[[str], object], batch: Batch | None = None
    ) -> None:
        """Replace a non-table artifact, such as an export or a model. ``write_fn`` receives the output folder."""
        manifest = self._latest(name)
        if not manifest.took(batch):
            folder = _new_run_folder()
            write_fn(f"{self.root}/{name}/{folder}")
            self._publish(name, replace(manifest, paths=[folder]), batch)

    def _holder(self, name: str) -> Warehouse | None:
        if self._wrote(name) or self._files.exists(plain_table_path(self.root, name)):
            return self
        return self._base._holder(name) if self._base else None

    def _scan(self, name: str, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if name in PARTITIONING and PARTITIONING[name].column not in schema.names:
            schema.add(PARTITIONING[name].column, DATE)
        if not manifest.paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(
            *[literal_path(f"{self.root}/{name}/{path}") for path in manifest.paths]
        )

    def _add(
        self,
        name: str,
        manifest: _Manifest,
        df: DataFrame,
        batch: Batch | None,
        in_order: bool = False,
        are_new: bool = False,
    ) -> None:
        folder, writer = _new_run_folder(), df.write
        if name in PARTITIONING:
            partition_col = PARTITIONING[name].column
            output_df = _with_partition_column(name, df)
            # Rebalance to avoid small files while still splitting partitions that are too large for a single task.
            writer = (
                output_df if in_order else output_df.hint("rebalance", partition_col)
            ).write.partitionBy(partition_col)
        writer.parquet(f"{self.root}/{name}/{folder}")
        if are_new and name in _STREAMED_TABLES:
            manifest = replace(manifest, deliveries=[*manifest.deliveries, folder])
        schema = df.schema.toNullable().jsonValue()
        self._publish(
            name,
            replace(manifest, schema=schema, paths=[*manifest.paths, folder]),
            batch,
        )

    def _publish(self, name: str, manifest: _Manifest, batch: Batch | None) -> None:
        batches = (
            {**manifest.batches, batch.name: batch.number}
            if batch
            else manifest.batches
        )
        manifest = replace(manifest, version=manifest.version + 1, batches=batches)
        self._files.create_text(
            self._listing_path(name, manifest.version), json.dumps(asdict(manifest))
        )
        log.info("published version %d of %s/%s", manifest.version, self.root, name)

    def _latest(self, name: str, before: Batch | None = None) -> _Manifest:
        # Binary search for the latest version, because a stream produces too many manifests to scan linearly.
        upper_bound = 1
        while self._wrote(name, upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda v: not self._wrote(name, v),
        )
        for version in reversed(range(1, first_missing)):
            manifest = _Manifest(
                **json.loads(self._files.read_text(self._listing_path(name, version)))
            )
            if not manifest.took(before):
                return manifest
        return _Manifest()

    def _wrote(self, name: str, version: int = 1) -> bool:
        return self._files.exists(self._listing_path(name, version))

    def _listing_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/_published/{version:010d}.json"


def _new_run_folder() -> str:
    return f"run={uuid.uuid4()}"


def _with_partition_column(name: str, df: DataFrame) -> DataFrame:
    partitioning = PARTITIONING.get(name)
    if partitioning is None or partitioning.column in df.columns:
        return df
    return df.withColumn(partitioning.column, expr(partitioning.expression))


def _find_files_with_keys(
    table: DataFrame, files: Collection[str], keys: DataFrame
) -> set[str]:
    """Return the files that contain any of the keys, reading only the key columns.

    Rows carry a checksum instead of the long file path. A collision only adds an extra file to the result.
    """
    if not files:
        return set()
    path = concat(lit("run="), substring_index("_metadata.file_path", "/run=", -1))
    candidates = table.filter(build_key_range_filter(keys)).select(
        *keys.columns, crc32(path.cast("binary")).alias("_file")
    )
    matches = semi_join(candidates, keys, match_nulls=True)
    checksums = {
        checksum for (checksum,) in matches.select("_file").distinct().collect()
    }
    return {file for file in files if zlib.crc32(file.encode()) in checksums}


def _exclude_files(
    paths: Collection[str], files: Collection[str], excluded: Collection[str]
) -> list[str]:
    """Return paths covering the ``files`` under ``paths``, minus ``excluded``. Unaffected folders aren't expanded."""
    expanded_folders = {
        folder for path in [*paths, *excluded] for folder in _path_prefixes(path)[:-1]
    }
    retained = (file for file in files if file not in excluded)
    return sorted(
        {
            next(path for path in _path_prefixes(file) if path not in expanded_folders)
            for file in retained
        }
    )


def _path_prefixes(path: str) -> list[str]:
    """Return every prefix of the path, e.g. ``a``, ``a/b`` and ``a/b/c`` for ``a/b/c``."""
    return list(accumulate(path.split("/"), "{}/{}".format))


def _table_relative_path(path: str) -> str:
    return path[path.rindex("/run=") + 1 :]

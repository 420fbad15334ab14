"""Parquet tables with atomic multi-table commits, for fault-tolerant merges and streams.

Every write goes to a new folder. A commit is a small manifest file listing each table's current
folders, so a job that fails before writing it leaves the tables unchanged, and readers never see
a partial update. A store supports only one writing job at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from cohortflow.operators.ordering import sort_rows
from cohortflow.session import create_local_dataframe, run_concurrently
from cohortflow.sources.filesystem import Location

# Compaction threshold: this many folders of one generation are merged into one of the next.
_MERGE_AT = 16


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema. If ``key`` is set, writes are upserts on that key.

    Each file is sorted by the first column, so lookups on that column read only matching Parquet
    pages. Compacted folders are globally sorted, so lookups also skip most files.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()


@dataclass
class Snapshot:
    """All tables as of one commit. ``folders`` lists each table's folder names and generations."""

    spark: SparkSession
    path: str
    commits: int
    batch_id: int
    folders: dict[str, list[tuple[str, int]]]

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has ever been written."""
        return table.name in self.folders

    def paths(self, table: Table) -> list[str]:
        """Return the folder paths of ``table``, oldest first."""
        return [
            f"{self.path}/{table.name}/{name}"
            for name, _ in self.folders.get(table.name, [])
        ]

    def read(self, table: Table) -> DataFrame:
        """Read ``table``, or return an empty DataFrame if it has never been written."""
        if not self.has(table):
            return create_local_dataframe(self.spark, [], table.schema)
        return _drop_tombstones(self._combined(table, self.paths(table)))

    def _combined(self, table: Table, paths: list[str]) -> DataFrame:
        """Return the latest row per key. The large base folder is anti-joined, not aggregated."""
        if not table.key or len(paths) == 1:
            return self._scan(table, *paths)
        base, *deltas = (self._scan(table, path) for path in paths)
        changes = deltas[0]
        if len(deltas) > 1:
            sequenced = [
                df.withColumn("_turn", lit(seq)) for seq, df in enumerate(deltas)
            ]
            latest_row = max_by(struct(*base.columns), "_turn").alias("newest")
            versions = reduce(DataFrame.union, sequenced).groupBy(*table.key)
            changes = versions.agg(latest_row).select("newest.*")
        return changes.unionByName(base.join(changes, list(table.key), "anti"))

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{table.schema}, _deleted boolean").parquet(
            *paths
        )


class Commit(Snapshot):
    """An open transaction. Reads include its own uncommitted writes.

    Different tables may be written from different threads.
    """

    def write(
        self, table: Table, df: DataFrame, delete: Column | None = None
    ) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the written rows.

        Rows for a keyed table must have unique, non-null keys. Where ``delete`` is true, the key
        is deleted instead.
        """
        fields = StructType.fromDDL(table.schema)
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in fields),
            (lit(False) if delete is None else delete).alias("_deleted"),
        )
        path = self._add_folder(
            table, typed_df.sortWithinPartitions(fields[0].name), generation=0
        )
        self._merge_small_folders(table)
        return _drop_tombstones(self._scan(table, path))

    def write_all(self, tables: dict[Table, DataFrame]) -> None:
        """Call :meth:`write` for multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *item) for item in tables.items())
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows."""
        self.folders.pop(table.name, None)
        return self.write(table, df)

    def _add_folder(self, table: Table, df: DataFrame, generation: int) -> str:
        name = f"{self.commits:012d}-{uuid.uuid4().hex}"
        path = f"{self.path}/{table.name}/{name}"
        df.write.parquet(path)
        self.folders.setdefault(table.name, []).append((name, generation))
        return path

    def _merge_small_folders(self, table: Table) -> None:
        folders = self.folders[table.name]
        while len(folders) >= _MERGE_AT and folders[-_MERGE_AT][1] == folders[-1][1]:
            generation = folders[-1][1] + 1
            compacted = self._combined(table, self.paths(table)[-_MERGE_AT:])
            del folders[-_MERGE_AT:]
            if not folders:
                compacted = compacted.filter(~col("_deleted"))
            self._add_folder(
                table, sort_rows(compacted, compacted.columns[:1]), generation
            )


class TableStore:
    """A set of transactional tables under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        count = self._count_commits()
        if count == 0:
            return Snapshot(self.spark, self.path, count, batch_id=-1, folders={})
        manifest = json.loads(self._commit_file(count - 1).read_text())
        return Snapshot(self.spark, self.path, count, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` as of the latest commit."""
        return self.snapshot().read(table)

    def folder(self, table: Table) -> str:
        """Return the single Parquet folder of a table that is always fully overwritten."""
        (path,) = self.snapshot().paths(table)
        return path

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch of the store's stream is already committed."""
        return batch_id <= self.snapshot().batch_id

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        base = self.snapshot()
        last_batch_id = base.batch_id if batch_id is None else batch_id
        pending = Commit(
            self.spark, self.path, base.commits, last_batch_id, deepcopy(base.folders)
        )
        yield pending
        if (pending.batch_id, pending.folders) != (base.batch_id, base.folders):
            manifest = {"batch_id": pending.batch_id, "folders": pending.folders}
            self._commit_file(base.commits).create_text(json.dumps(manifest))

    def unused_folders(self, table: Table) -> list[str]:
        """List folders orphaned by compaction or interrupted jobs, for retention cleanup.

        Call only when no job is writing, because the result includes uncommitted folders.
        """
        table_root = Location(self.spark, f"{self.path}/{table.name}")
        existing_paths = {f"{table_root.path}/{name}" for name in table_root.names()}
        return sorted(existing_paths - set(self.snapshot().paths(table)))

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:012d}.json")

    def _count_commits(self) -> int:
        """Count commits by exponential search instead of listing them. Versions have no gaps."""
        count, stride = 0, 1
        while stride:
            if self._commit_file(count + stride - 1).exists():
                count, stride = count + stride, stride * 2
            else:
                stride //= 2
        return count


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col("_deleted")).drop("_deleted")

"""Parquet table store with atomic multi-table commits.

Exactly-once payment requires settlement stamps, the ledger and the run log to become visible
atomically, which plain Parquet writes cannot guarantee. Each write therefore goes to a new folder
under `data/`, and a commit adds a small numbered manifest under `commits/` listing each table's
folders. Uncommitted data from a failed job is never read. Nothing is overwritten or deleted.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, struct

from tillsweep.errors import StorageError
from tillsweep.sources.files import FileSystem, unique_name
from tillsweep.sources.schemas import Schema, conform_to_schema, to_ddl
from tillsweep.sources.tables import empty_table

log = logging.getLogger(__name__)

# Streams write a folder per batch. Compact at this count: upserts always, appends if small in total.
MAX_FOLDERS = 24
SMALL_SIZE_BYTES = 1 << 30

# Metadata columns added to upserted rows; the highest `_change` takes precedence.
_CHANGE_COLUMNS = {"_deleted": "boolean", "_change": "int"}
_SEALED_KEY = "sealed"


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with a key are upserted; the rest are append-only.

    `period` is a SQL expression for a non-null partition date. If the table has a key, it must
    depend only on the key columns.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    period: str | None = None

    def periods_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in `df`. Low cardinality makes collecting safe."""
        return df.agg(collect_set(expr(self.period))).first()[0]


def log_write(what: str) -> None:
    log.info("wrote %s", what)


class Store:
    """The latest committed snapshot, plus any writes since made through this instance.

    `notes` holds small metadata that must commit with the data, such as a stream's last batch.
    `on_write` is called after each completed write, to track progress or abort the job there.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_write: Callable[[str], None] = log_write,
    ):
        self.spark = spark
        self.root = root
        self.on_write = on_write
        self._files = FileSystem(spark, root)
        last_commit = self._files.last_name(f"{root}/commits/[0-9]*.json")
        self.version = int(last_commit.removesuffix(".json")) if last_commit else 0
        manifest = {"tables": {}, "notes": {}}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._commit_path(self.version))
            )
        self.notes: dict = manifest["notes"]
        self._sealed_for = self.notes.get(_SEALED_KEY)
        self._folders: dict[str, list[str]] = manifest["tables"]

    def commit(self) -> None:
        """Commit all pending writes atomically. Fails if a concurrent writer committed first."""
        if self._sealed_for:
            raise StorageError(f"{self.root} takes no more changes: {self._sealed_for}")
        manifest = {"tables": self._folders, "notes": self.notes}
        self._files.create_text(
            self._commit_path(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        self.on_write("commit")

    def seal(self, reason: str) -> None:
        """Write a final commit and mark the store read-only."""
        self.notes[_SEALED_KEY] = reason
        self.commit()
        self._sealed_for = reason

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return table.name in self._folders

    def read(self, table: Table, periods: list[date] | None = None) -> DataFrame:
        """Read the table, pruning partitions to `periods` if given."""
        folders = self._folders.get(table.name, [])
        if not table.key or len(folders) < 2:
            return self._scan(table, folders, periods)
        base_df = self._scan(table, folders[:1], periods)
        changes_df = self._changes(table, folders[1:], periods)
        changed_keys_df = changes_df.select(struct(*table.key).alias("changed"))
        join_condition = [
            col(name).eqNullSafe(col("changed")[name]) for name in table.key
        ]
        upserts_df = changes_df.where(~col("_deleted")).select(*table.schema)
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            upserts_df
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them read back from storage, to avoid recomputing them later."""
        self._merge_appends(table)
        return self._scan(
            table, [self._write(table, conform_to_schema(df, table.schema))]
        )

    def clear(self, table: Table) -> None:
        self._folders[table.name] = []

    def divide(
        self, df: DataFrame, condition: Column, met: Table, unmet: Table
    ) -> None:
        """Split rows by `condition` and append to two tables with the same schema in one pass."""
        folder = f"data/{unique_name(met.name)}"
        flagged_df = df.select(*met.schema, condition.eqNullSafe(True).alias("met"))
        flagged_df.write.partitionBy("met").parquet(f"{self.root}/{folder}")
        for table, partition_dir in (
            (met, f"{folder}/met=true"),
            (unmet, f"{folder}/met=false"),
        ):
            self._merge_appends(table)
            folders = self._folders.setdefault(table.name, [])
            if self._files.exists(f"{self.root}/{partition_dir}"):
                folders.append(partition_dir)
        self.on_write(met.name)

    def upsert(
        self, table: Table, df: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Insert, update or delete by key. Writes only `df`, which must have unique keys."""
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        if not self._folders.get(table.name):
            self.append(table, df.where(~is_deleted))
            return
        self._merge_upserts(table)
        self._write_changes(table, df.withColumn("_deleted", is_deleted))

    def _merge_appends(self, table: Table) -> None:
        recent_folders = self._folders.get(table.name, [])[-MAX_FOLDERS:]
        if (
            len(recent_folders) == MAX_FOLDERS
            and sum(map(self._size, recent_folders)) < SMALL_SIZE_BYTES
        ):
            del self._folders[table.name][-MAX_FOLDERS:]
            self._write(table, self._scan(table, recent_folders))

    def _merge_upserts(self, table: Table) -> None:
        """Compact the change folders into one, or into the base folder once they reach its size."""
        base_folder, *change_folders = self._folders[table.name]
        if len(change_folders) + 1 < MAX_FOLDERS:
            return
        if sum(map(self._size, change_folders)) < self._size(base_folder):
            self._folders[table.name] = [base_folder]
            self._write_changes(table, self._changes(table, change_folders))
        else:
            merged_df = self.read(table)
            self.clear(table)
            self._write(table, merged_df)

    def _changes(
        self, table: Table, folders: list[str], periods: list[date] | None = None
    ) -> DataFrame:
        """Return the latest change for each key in the given folders."""
        value_cols = [name for name in table.schema if name not in table.key]
        return (
            self._scan(
                replace(table, schema={**table.schema, **_CHANGE_COLUMNS}),
                folders,
                periods,
            )
            .groupBy(*table.key)
            .agg(max_by(struct("_deleted", *value_cols), "_change").alias("latest"))
            .select(*table.key, "latest.*")
        )

    def _write_changes(self, table: Table, changes_df: DataFrame) -> None:
        versioned_df = changes_df.withColumn(
            "_change", lit(len(self._folders[table.name]))
        )
        self._write(
            table, conform_to_schema(versioned_df, {**table.schema, **_CHANGE_COLUMNS})
        )

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"data/{unique_name(table.name)}"
        writer = df.write
        if table.period:
            with_period_df = df.withColumn("period", expr(table.period))
            writer = with_period_df.hint("rebalance", "period").write.partitionBy(
                "period"
            )
        writer.parquet(f"{self.root}/{folder}")
        self._folders.setdefault(table.name, []).append(folder)
        self.on_write(table.name)
        return folder

    def _scan(
        self, table: Table, folders: list[str], periods: list[date] | None = None
    ) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return empty_table(self.spark, table.schema)
        if not table.period:
            return self.spark.read.schema(to_ddl(table.schema)).parquet(*paths)
        reader = self.spark.read.schema(to_ddl({**table.schema, "period": "date"}))
        df = reduce(lambda a, b: a.union(b), map(reader.parquet, paths))
        partition_filter = lit(True) if periods is None else col("period").isin(periods)
        return df.where(partition_filter).drop("period")

    def _size(self, folder: str) -> int:
        return self._files.size(f"{self.root}/{folder}")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

"""Keyed Parquet tables that support upserts without a table format.

Plain Parquet has no `MERGE`, and overwriting a folder loses data if the job fails midway. Instead,
each write goes to a new `load=...` folder and is committed by a marker file in `_done`. Write cost
is proportional to the rows changed, a failed write has no effect, and a DataFrame from `read` is a
snapshot unaffected by later writes. Concurrent writers are not supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StructType

from tiffin.operators import surrogates
from tiffin.operators.batch_keys import BatchKeys
from tiffin.operators.key_filters import (
    hash_keys,
    prefilter_by_keys,
    find_common_key_hashes,
    split_by_key_hashes,
    split_by_keys,
    filter_by_key_hashes,
)
from tiffin.operators.keyed import (
    first_per_key,
    matching,
    keys_equal_null_safe,
    join_as_struct,
    anti_join,
)
from tiffin.operators.partitions import estimated_bytes, coalesce_if_tiny, is_small
from tiffin.storage import files, row_masks
from tiffin.storage.layout import MICROS, Layout
from tiffin.storage.scratch import materialize_and_count, materialize_if_needed

# A load inserts new keys, updates or deletes existing ones, or represents the full table. A
# snapshot's commit marker lists the older files that it retains.
APPEND = "append"
UPSERT = "upsert"
SNAPSHOT = "snapshot"
# An upsert too large to broadcast. It stores a mask (deletion vector) of the rows it replaces, so
# readers don't have to look them up by key.
PATCH = "patch"
_MASK_FOLDER = "_replaced/mask"

_MAX_ID_ATTEMPTS = 10
# Each file is sorted by a single task, and its rows take ten times their on-disk size in memory.
_COMPACTED_FILE_BYTES = 64 << 20


class _Load(NamedTuple):
    number: int
    kind: str
    folder: str


def _format_load_name(number: int, kind: str) -> str:
    return f"load={number:09d}-{kind}"


def _to_relative_path(file_uri: str) -> str:
    return "load=" + unquote(file_uri).rpartition("/load=")[2]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table with a `ddl` schema and a `layout` that controls data skipping."""

    spark: SparkSession
    path: str
    ddl: str
    key: tuple[str, ...]
    layout: Layout = Layout()

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def version(self) -> int:
        """Return the latest committed version, or 0 if nothing has been written."""
        return max((load.number for load in self._loads()), default=0)

    def read(
        self, version: int | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read the latest or given `version`, keeping rows with a time column >= `since` if set."""
        rows = self._content(self._live_loads(version))
        return self._declared(
            rows if since is None else rows.filter(self.layout.since(since))
        )

    def changes_since(self, version: int, with_deleted_flag: bool = False) -> DataFrame:
        """Return all rows inserted, updated or deleted after `version`. Keys may repeat."""
        loads = [
            load
            for load in self._loads()
            if load.number > version and load.kind != SNAPSHOT
        ]
        rows = self._scan(loads if version else self._live_loads())
        return self._declared(rows, *["_deleted deleted"] * with_deleted_flag)

    def insert_missing(
        self,
        rows: DataFrame,
        within: Column | None = None,
        since: datetime | None = None,
    ) -> int:
        """Insert the rows whose key is not in the table, and return the number inserted.

        `within` and `since` prune the scan of existing rows, so all of `rows` must satisfy them.
        """
        return self.append(self.missing(self._declared(rows), within, since))

    def missing(
        self,
        rows: DataFrame,
        within: Column | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Return the rows that `insert_missing` would insert.

        `rows` only needs the key columns, with types matching the table schema.
        """
        if not self.version():
            return rows
        new_df, candidates_df, existing_df = self._with_rivals(
            rows, self._stored(within, since)
        )
        return new_df.union(
            join_as_struct(
                candidates_df, existing_df.select(*self.key), self.key, "left_anti"
            )
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows whose keys are known to be new, and return the number written."""
        return self._write(rows, APPEND)

    def merge(
        self,
        rows: DataFrame,
        *,
        keep: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        within: Column | None = None,
        since: datetime | None = None,
        replacing: DataFrame | None = None,
    ) -> int:
        """Upsert rows with unique keys, and return the number of rows affected.

        On a key match, the columns in `keep` retain their existing values. With `newest_by`, a row
        is updated only if the incoming row is greater in those columns, although rows older than
        `since` may be overwritten without comparison. Every existing row with a matching key must
        satisfy `within`. `replacing` is a subset of the existing rows that satisfy `within`; those
        whose key is absent from `rows` are deleted in the same commit.
        """
        if not self.version():
            return self._write(rows, APPEND)
        rows = self._declared(rows)
        target_df = self._stored(within, since)
        if replacing is not None or not is_small(target_df):
            rows = materialize_if_needed(rows)
        kind = _choose_upsert_kind(rows, target_df)
        if kind == PATCH and since is not None:
            # The mask must also cover rows older than `since`.
            target_df = self._stored(within)
        deletes_df = None if replacing is None else anti_join(replacing, rows, self.key)
        return self._write(
            self._changes(rows, target_df, keep, newest_by), kind, deletes_df, within
        )

    def newer(
        self, rows: DataFrame, newest_by: Sequence[str], within: Column | None = None
    ) -> DataFrame:
        """Return the rows that `merge` would write.

        `rows` only needs the key and `newest_by` columns, with types matching the table schema.
        """
        if not self.version():
            return rows
        return self._changes(rows, self._stored(within), (), newest_by).drop(
            "_replaces"
        )

    def upsert(self, rows: DataFrame, within: Column | None = None) -> int:
        """Upsert rows already known to be `newer`, skipping the comparison that `merge` does."""
        if not self.version():
            return self.append(rows)
        kind = _choose_upsert_kind(rows, self.read())
        return self._write(rows.withColumn("_replaces", lit(True)), kind, within=within)

    def delete(self, keys_df: DataFrame, within: Column | None = None) -> int:
        """Delete the rows that match `keys_df` and `within`, and return the number deleted."""
        target_df = self.read() if within is None else self.read().filter(within)
        return self._write(
            target_df.limit(0), UPSERT, deleted=matching(target_df, keys_df, self.key)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows`. `changes_since` does not report overwrites."""
        return self._write(rows, SNAPSHOT)

    def compact(self) -> None:
        """Compact the live loads into one snapshot, so that reads are a plain scan.

        The version is unchanged. Files of the first load with no replaced rows are not rewritten.
        """
        live_loads = self._live_loads()
        if len(live_loads) < 2:
            return
        base_df = self._scan(live_loads[:1])
        replaced_df = self._replaced(
            base_df, self._scan(_filter_upserts(live_loads)), "left_semi"
        )
        if _filter_patches(live_loads):
            replaced_df = replaced_df.union(
                row_masks.apply_mask(base_df, self._mask(live_loads), "left_semi")
            )
        stale_files = {
            _to_relative_path(row[0])
            for row in replaced_df.select("_file").distinct().collect()
        }
        retained_files = {
            _to_relative_path(file) for file in base_df.inputFiles()
        } - stale_files
        rewrite_df = self._scan(live_loads, skipping=retained_files)
        file_count = min(
            len(rewrite_df.inputFiles()),
            estimated_bytes(rewrite_df) / _COMPACTED_FILE_BYTES,
        )
        rows = self._declared(
            self._content(live_loads, skipping=retained_files), "false _deleted"
        )
        load_name = _format_load_name(live_loads[-1].number, SNAPSHOT)
        self._commit(
            *self._new_folder(rows, load_name, math.ceil(file_count)),
            *sorted(retained_files),
        )

    def stored_rows(self) -> DataFrame:
        """Return all physical rows in the live files, including replaced and deleted rows."""
        return self._declared(self._scan(self._live_loads()))

    def obsolete_paths(self, version: int | None = None) -> list[str]:
        """Return paths not needed from `version` (default: latest) on, for the owner to delete."""
        live_loads = self._live_loads(version)
        base_version = live_loads[0].number if live_loads else 0
        folders = set(files.list_names(self.spark, self.path))
        old_loads = [
            x for x in self._loads() if x.folder in folders and x.number <= base_version
        ]
        live_paths, obsolete = set(self._parts(live_loads)), []
        for load in old_loads:
            if any(live_path.startswith(f"{load.folder}/") for live_path in live_paths):
                load_files = self._read_parts([load.folder]).inputFiles()
                obsolete += sorted(
                    {_to_relative_path(file) for file in load_files} - live_paths
                )
            elif load.folder not in live_paths:
                obsolete.append(load.folder)
        return [f"{self.path}/{path}" for path in obsolete]

    def _loads(self) -> list[_Load]:
        loads = []
        for folder in files.list_names(self.spark, f"{self.path}/_done"):
            number, kind, _ = folder.removeprefix("load=").split("-")
            loads.append(_Load(int(number), kind, folder))
        return loads

    def _live_loads(self, version: int | None = None) -> list[_Load]:
        loads = [
            load for load in self._loads() if version is None or load.number <= version
        ]
        base = [load for load in loads if load.kind == SNAPSHOT][-1:]
        return base + [
            load for load in loads if not base or load.number > base[0].number
        ]

    def _parts(self, loads: list[_Load]) -> list[str]:
        """Return the folders of `loads`, plus any older files retained by their snapshots."""
        paths = [load.folder for load in loads]
        for load in loads:
            if load.kind == SNAPSHOT:
                marker = files.read_text(self.spark, f"{self.path}/_done/{load.folder}")
                paths += marker.splitlines()[1:]
        return paths

    def _read_parts(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.ddl}, _deleted boolean, {MICROS} long, load string"
        )
        if not paths:
            return reader.parquet().limit(0).selectExpr("*", "'' _file", "0L _row")
        rows = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{p}" for p in paths)
        )
        return rows.selectExpr(
            "*", "_metadata.file_path _file", "_metadata.row_index _row"
        )

    def _scan(self, loads: list[_Load], skipping: set[str] = frozenset()) -> DataFrame:
        rows = self._read_parts(self._parts(loads))
        if skipping:
            return self._read_parts(
                sorted(set(map(_to_relative_path, rows.inputFiles())) - skipping)
            )
        return rows

    def _declared(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = [
            f"cast(`{f.name}` as {f.dataType.simpleString()}) `{f.name}`"
            for f in self.schema
        ]
        return rows.selectExpr(*casts, *extra_exprs)

    def _content(
        self, loads: list[_Load], skipping: set[str] = frozenset()
    ) -> DataFrame:
        rows = self._upserted(loads, skipping)
        if not _filter_patches(loads):
            return rows
        return row_masks.apply_mask(
            rows.filter("not _deleted"), self._mask(loads), "left_anti"
        )

    def _mask(self, loads: list[_Load]) -> DataFrame:
        folders = [
            f"{self.path}/{load.folder}/{_MASK_FOLDER}"
            for load in _filter_patches(loads)
        ]
        return self.spark.read.schema(row_masks.MASK_SCHEMA).parquet(*folders)

    def _upserted(self, loads: list[_Load], skipping: set[str]) -> DataFrame:
        """Apply upserts to the other loads, shuffling only the rows that they may have replaced."""
        rows = self._scan([load for load in loads if load.kind != UPSERT], skipping)
        if not _filter_upserts(loads):
            return rows
        changes_df = coalesce_if_tiny(self._scan(_filter_upserts(loads)))
        candidates_df, unchanged_df = split_by_keys(rows, changes_df, self.key)
        latest_df = first_per_key(changes_df, self.key, [desc("load")]).filter(
            "not _deleted"
        )
        return unchanged_df.union(
            self._replaced(candidates_df, changes_df, "left_anti")
        ).unionByName(latest_df)

    def _replaced(self, rows: DataFrame, changes_df: DataFrame, how: str) -> DataFrame:
        keys_df = changes_df.select(struct(*self.key, "load").alias("other"))
        return rows.join(
            keys_df,
            keys_equal_null_safe(self.key) & (col("other.load") > col("load")),
            how,
        )

    def _stored(
        self, within: Column | None, since: datetime | None = None
    ) -> DataFrame:
        target_df = self.read(since=since)
        return target_df if within is None else target_df.filter(within)

    def _with_rivals(
        self, rows: DataFrame, target_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Split incoming rows by whether their key may already exist in the target.

        Return the rows that are definitely new, the rows that may match, and a superset of the
        matching target rows.
        """
        if is_small(target_df):
            return rows.limit(0), rows, target_df
        rows = materialize_if_needed(rows)
        existing_df = prefilter_by_keys(target_df, rows, self.key)
        if is_small(rows):
            return rows.limit(0), rows, existing_df
        common_hashes_df, count = materialize_and_count(
            find_common_key_hashes(rows, existing_df, self.key)
        )
        if not count:
            return rows, rows.limit(0), target_df.limit(0)
        candidates_df, new_df = split_by_key_hashes(rows, common_hashes_df, self.key)
        return (
            new_df,
            candidates_df,
            filter_by_key_hashes(target_df, common_hashes_df, self.key),
        )

    def _changes(
        self,
        rows: DataFrame,
        target_df: DataFrame,
        keep: Sequence[str],
        newest_by: Sequence[str],
    ) -> DataFrame:
        """Return the inserts and updates for a merge. `_replaces` is true for updates."""
        new_df, candidates_df, existing_df = self._with_rivals(rows, target_df)
        compare_columns = newest_by or [
            column for column in self.schema.names if column not in keep
        ]
        existing_df = existing_df.select(
            *dict.fromkeys([*self.key, *compare_columns, *keep])
        )
        is_new = col("other").isNull()
        incoming = struct(*compare_columns)
        current = struct(
            *[col("other")[column].alias(column) for column in compare_columns]
        )
        joined_df = join_as_struct(candidates_df, existing_df, self.key)
        changes_df = joined_df.filter(
            is_new | (incoming > current if newest_by else incoming != current)
        )
        for column in keep:
            retained_value = when(is_new, col(column)).otherwise(col("other")[column])
            changes_df = changes_df.withColumn(column, retained_value)
        changes_df = changes_df.withColumn("_replaces", ~is_new).drop("other")
        return new_df.withColumn("_replaces", lit(False)).union(changes_df)

    def _mask_of(self, keys_df: DataFrame, within: Column | None) -> DataFrame:
        """Build a row mask for the current rows that match `keys_df`."""
        target_df = self._content(self._live_loads())
        target_df = target_df if within is None else target_df.filter(within)
        candidates_df = filter_by_key_hashes(
            target_df, hash_keys(keys_df, self.key, typed_like=target_df), self.key
        )
        masks_df = row_masks.select_with_row_mask(candidates_df, *self.key)
        return row_masks.merge_masks(
            join_as_struct(masks_df, keys_df.select(*self.key), self.key, "left_semi")
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        deleted: DataFrame | None = None,
        within: Column | None = None,
    ) -> int:
        is_patch = kind == PATCH
        rows = self._declared(rows, "false _deleted", *["_replaces"] * is_patch)
        if deleted is not None:
            tombstone_flags = ["true _deleted", *["true _replaces"] * is_patch]
            rows = rows.union(self._declared(deleted, *tombstone_flags))
        previous_version = self.version()
        folder, row_count = self._draft(
            rows, _format_load_name(previous_version + 1, kind)
        )
        if row_count and is_patch:
            uncommitted_df = self.spark.read.schema(rows.schema).parquet(folder.path)
            mask_df = self._mask_of(uncommitted_df.filter("_replaces"), within)
            mask_df.write.options(**files.ZSTD_WRITE_OPTIONS).parquet(
                f"{folder.path}/{_MASK_FOLDER}"
            )
        if not row_count and kind != SNAPSHOT:
            folder.remove()
        elif self.version() != previous_version:
            folder.remove()
            raise RuntimeError(f"another job wrote to {self.path} at the same time")
        else:
            self._commit(folder, row_count)
        return row_count

    def _commit(
        self, folder: files.ManagedFolder, row_count: int, *retained_files: str
    ) -> None:
        marker = "".join(f"{line}\n" for line in (row_count, *retained_files))
        files.write_text(self.spark, f"{self.path}/_done/{folder.name}", marker)

    def _draft(
        self, rows: DataFrame, load_name: str
    ) -> tuple[files.ManagedFolder, int]:
        return self._new_folder(rows, load_name)

    def _new_folder(
        self, rows: DataFrame, load_name: str, file_count: int | None = None
    ) -> tuple[files.ManagedFolder, int]:
        """Write rows to a new, uncommitted folder, and return the folder and row count."""
        folder = files.ManagedFolder(self.spark, self.path, load_name)
        observation = Observation()
        rows = self.layout.arrange(rows, file_count)
        rows = rows.observe(observation, F.count("*").alias("rows"))
        writer = rows.write.mode("append").options(
            **self.layout.write_options(self.spark)
        )
        writer.partitionBy(*self.layout.subfolders).parquet(folder.path)
        return folder, observation.get["rows"]


def _filter_upserts(loads: list[_Load]) -> list[_Load]:
    return [load for load in loads if load.kind == UPSERT]


def _filter_patches(loads: list[_Load]) -> list[_Load]:
    return [load for load in loads if load.kind == PATCH]


def _choose_upsert_kind(rows: DataFrame, target_df: DataFrame) -> str:
    return UPSERT if is_small(target_df) or is_small(rows) else PATCH


class Dimension(Table):
    """A dimension table that assigns each natural key a surrogate `id`, stable across updates.

    Every write is checked for duplicate ids before it is committed, so readers never see one.
    """

    def merge(self, rows: DataFrame, *, keep: Sequence[str] = (), **options) -> int:
        """Merge rows that have no `id`, generating one for each new key. See `Table.merge`."""
        with_id_df = rows.withColumn("id", surrogates.hashed_id(self.key, attempt=0))
        return super().merge(with_id_df, keep=["id", *keep], **options)

    def _draft(
        self, rows: DataFrame, load_name: str
    ) -> tuple[files.ManagedFolder, int]:
        folder, row_count = self._new_folder(rows, load_name)
        for attempt in range(1, _MAX_ID_ATTEMPTS):
            if not row_count:
                return folder, row_count
            uncommitted_df = self.spark.read.schema(rows.schema).parquet(folder.path)
            target_df = self.read()
            if self.version():
                target_df = BatchKeys(uncommitted_df, "id").narrow(target_df, "id")
            assignments_df = surrogates.get_id_assignments(
                uncommitted_df, target_df, self.key
            )
            if surrogates.find_id_collisions(assignments_df).isEmpty():
                return folder, row_count
            stale_folder = folder
            rehashed_df = surrogates.rehash_collisions(
                uncommitted_df, assignments_df, self.key, attempt
            )
            folder, row_count = self._new_folder(rehashed_df, load_name)
            stale_folder.remove()
        folder.remove()
        raise RuntimeError(f"{self.path} holds a surrogate id more than once")

"""Merge-on-read upserts for plain Parquet, which does not support MERGE.

Rewriting a large table for every batch of changes is too expensive. Instead, each batch is written to a
numbered folder next to the base snapshot, and an anti join drops the superseded rows at read time::

    _key    _writes/0000000001-full    _writes/0000000002-changes    _writes/0000000003-changes

A folder is committed only once Spark writes its ``_SUCCESS`` marker, so readers never see a failed write.
Files that a reader may be using are never modified or deleted. A table supports one writer at a time.

A table can be partitioned by a function of its key. A batch then reads only the affected partitions,
readers join only partitions with changes, and compaction rewrites only those above the change threshold.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, regexp_extract
from pyspark.sql.types import StructType

from lakeloom.errors import MissingInputError
from lakeloom.operators.combine import union_all
from lakeloom.operators.dedup import first_per_key
from lakeloom.operators.joins import (
    broadcast_if_fits,
    fits_broadcast,
    get_shuffle_partitions,
)
from lakeloom.operators.sieve import candidates, anti_join_keys, should_use_bloom_filter
from lakeloom.sources import files
from lakeloom.sources.writing import table_writer, unsorted_partitions

DELETED = "_deleted"
_WRITE_NO = "_write_no"
_PARTITION_COLUMN = "_part"
_KEY_FILE = "_key"
_PARTITION_FILE = "_partition"
_WRITES_FOLDER = "_writes"

# Folder kinds: a full snapshot, a snapshot of some partitions, merged change batches, or a single change batch.
_FULL = "full"
_PARTIAL = "partial"
_MERGED = "merged"
_CHANGES = "changes"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d{{10}})-({_FULL}|{_PARTIAL}|{_MERGED}|{_CHANGES})"
)

_MIN_BUCKETS = 64

RowFilter = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the no-op :data:`RowFilter`."""
    return rows


def id_bucket_expr(spark: SparkSession, column: str) -> str:
    """Build a SQL hash bucketing expression with one bucket per shuffle partition, and at least 64 buckets.

    The last three characters of the ID are not hashed, so a batch of sequential IDs maps to few buckets.
    """
    num_buckets = max(_MIN_BUCKETS, get_shuffle_partitions(spark))
    return f"pmod(xxhash64(left({column}, length({column}) - 3)), {num_buckets})"


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds for merging change folders and for rewriting a table or partition."""

    max_change_folders: int = 16
    max_changed_share: float = 0.2
    min_changed_bytes: int = 128 * 2**20


@dataclass(frozen=True)
class _WriteFolder:
    """The output of one write. Its ``outdated`` partitions are superseded by a later snapshot and skipped on read."""

    path: str
    number: int
    kind: str
    outdated: frozenset[int] = frozenset()

    @property
    def is_copy(self) -> bool:
        return self.kind in (_FULL, _PARTIAL)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per ``key``.

    Columns that start with an underscore are internal metadata and hidden from readers. A row with
    ``_deleted`` set is a tombstone: it marks its key as deleted but retains the metadata. ``partition`` is a SQL
    expression over the key that must return a small, non-null integer. It cannot change after the first write.
    With ``few_partitions`` (for low-cardinality values such as months), large full snapshots skip the write shuffle.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    compaction: CompactionPolicy = CompactionPolicy()
    partition: str | None = None
    few_partitions: bool = False

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Return the keyed table at ``path``, if any, without listing unrelated files."""
        key_file = f"{path}/{_KEY_FILE}"
        if not files.exists(spark, key_file):
            return None
        table = cls(spark, path, files.read_text(spark, key_file).split())
        return table if table.exists() else None

    def exists(self) -> bool:
        """Return whether a full snapshot has been committed."""
        return bool(self._current_folders())

    def is_empty(self) -> bool:
        """Return whether the table has no rows or tombstones. Partitioned tables need only a file listing."""
        folders = self._required_folders()
        return (
            not self._stored_partitions(folders)
            if self._partition
            else self._scan(folders).isEmpty()
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique on the key. The first call sets the schema."""
        if not self.exists():
            files.write_text(self.spark, f"{self.path}/{_KEY_FILE}", " ".join(self.key))
            files.write_text(
                self.spark, f"{self.path}/{_PARTITION_FILE}", self.partition or ""
            )
            files.write_schema(self.spark, self.path, _with_write_no(rows, 0).schema)
        self._write(rows, _FULL)

    def upsert(self, rows: DataFrame) -> None:
        """Update or insert ``rows``, which must be unique on the key. Columns not in the table schema are ignored."""
        fields = [
            field for field in self._schema if field.name not in (DELETED, _WRITE_NO)
        ]
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        ]
        self._write(_with_deleted_flag(rows).selectExpr(*cast_exprs, DELETED), _CHANGES)

    def read(
        self, row_filter: RowFilter = all_rows, around: DataFrame | None = None
    ) -> DataFrame:
        """Return the current, non-deleted rows. Later writes do not affect the returned DataFrame.

        ``row_filter`` is applied to the base scan, so only matching rows can be shuffled to join with the changes.
        If ``around`` is given, the scan is pruned to the partitions that its rows map to.
        """
        df = self.state(row_filter, around)
        return df.filter(~col(DELETED)).drop(
            *[column for column in df.columns if column.startswith("_")]
        )

    def state(
        self, row_filter: RowFilter = all_rows, around: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include tombstones and metadata columns."""
        return self._resolved(
            self._required_folders(), self._partitions_of(around), row_filter
        )

    def history(self, around: DataFrame | None = None) -> DataFrame:
        """Scan all row versions retained since the last compaction, including superseded ones, without merging."""
        return self._scan(self._required_folders(), self._partitions_of(around))

    def history_of(self, ids: DataFrame) -> DataFrame:
        """Return the :meth:`history` of ``ids``, reading only their partitions. Requires a single-column key."""
        (key,) = self.key
        history_df = self.history(ids)
        distinct_ids = ids.select(key).distinct()
        if should_use_bloom_filter(history_df, self.key, distinct_ids):
            # Spark would push a semi join below the Bloom filter. The IDs are distinct, so an inner join is equivalent.
            return candidates(history_df, distinct_ids, self.key).join(
                distinct_ids, key
            )
        return history_df.join(broadcast_if_fits(distinct_ids), key, "left_semi")

    def compact_if_due(self) -> None:
        """Rewrite partitions (or an unpartitioned table) and merge change folders once they exceed their thresholds."""
        folders = self._required_folders()
        base_folders, change_folders = _split_base_and_change_folders(folders)
        if (
            changed_bytes := self._size(change_folders)
        ) > self.compaction.min_changed_bytes:
            if self._partition:
                self._compact_partitions(folders)
            elif changed_bytes > self.compaction.max_changed_share * self._size(
                base_folders
            ):
                self._write(self._resolved(folders), _FULL)
            _, change_folders = _split_base_and_change_folders(self._required_folders())
        if len(change_folders) > self.compaction.max_change_folders:
            self._write(self._newest_rows(change_folders), _MERGED)

    def unused_folders(self) -> list[str]:
        """List folders the table no longer reads. They are safe to delete when no writer or older reader is active."""
        active_paths = {folder.path for folder in self._current_folders()}
        return sorted(
            folder.path
            for folder in self._all_folders()
            if folder.path not in active_paths
        )

    @cached_property
    def _schema(self) -> StructType:
        full_snapshot, *_ = self._required_folders()
        return (
            files.read_schema(self.spark, self.path)
            or self.spark.read.parquet(full_snapshot.path).schema
        )

    @cached_property
    def _partition(self) -> str:
        partition_file = f"{self.path}/{_PARTITION_FILE}"
        return (
            files.read_text(self.spark, partition_file)
            if files.exists(self.spark, partition_file)
            else ""
        )

    def _partitions_of(self, rows: DataFrame | None) -> set[int] | None:
        """Collect the partition IDs of ``rows``, bounded by the table's partition count. None means all partitions."""
        if rows is None or not self._partition:
            return None
        return {
            part_id
            for (part_id,) in rows.selectExpr(self._partition).distinct().collect()
        }

    def _stored_partitions(
        self, folders: Sequence[_WriteFolder], subset: set[int] | None = None
    ) -> set[int]:
        partitions = set()
        for folder in folders:
            names = files.list_entry_names(self.spark, folder.path)
            partitions |= {
                int(name.partition("=")[2])
                for name in names
                if name.startswith(_PARTITION_COLUMN)
            } - folder.outdated
        return partitions if subset is None else partitions & subset

    def _resolved(
        self,
        folders: Sequence[_WriteFolder],
        partitions: set[int] | None = None,
        row_filter: RowFilter = all_rows,
    ) -> DataFrame:
        """Merge base and change folders, returning the latest row per key in ``partitions``."""
        base_folders, change_folders = _split_base_and_change_folders(folders)
        if not change_folders:
            return row_filter(self._scan(base_folders, partitions))
        passthrough_dfs = []
        if self._partition:
            changed_partitions = self._stored_partitions(change_folders, partitions)
            if (
                unchanged_partitions := self._stored_partitions(
                    base_folders, partitions
                )
                - changed_partitions
            ):
                passthrough_dfs.append(
                    row_filter(self._scan(base_folders, unchanged_partitions))
                )
            partitions = changed_partitions
        changed_keys = self._scan(change_folders, partitions).select(*self.key)
        unchanged_df = anti_join_keys(
            row_filter(self._scan(base_folders, partitions)), changed_keys, self.key
        )
        return union_all(
            [
                unchanged_df,
                *passthrough_dfs,
                row_filter(self._newest_rows(change_folders, partitions)),
            ]
        )

    def _scan(
        self, folders: Sequence[_WriteFolder], partitions: set[int] | None = None
    ) -> DataFrame:
        if not self._partition:
            return self.spark.read.schema(self._schema).parquet(
                *[folder.path for folder in folders]
            )
        df = union_all(
            _exclude_partitions(self._listed(folder.path), folder.outdated)
            for folder in folders
        )
        return (
            df
            if partitions is None
            else df.filter(col(_PARTITION_COLUMN).isin(sorted(partitions)))
        ).drop(_PARTITION_COLUMN)

    @cached_property
    def _listed(self) -> Callable[[str], DataFrame]:
        """A cached reader for partitioned folders. Folders are immutable, so active ones are listed only once."""
        schema = StructType([*self._schema]).add(_PARTITION_COLUMN, "integer")
        memoize = lru_cache(2 * self.compaction.max_change_folders + 3)
        return memoize(lambda folder: self.spark.read.schema(schema).parquet(folder))

    def _newest_rows(
        self, folders: Sequence[_WriteFolder], partitions: set[int] | None = None
    ) -> DataFrame:
        df = self._scan(folders, partitions)
        return (
            first_per_key(df, self.key, [desc(_WRITE_NO)]) if len(folders) > 1 else df
        )

    def _compact_partitions(self, folders: Sequence[_WriteFolder]) -> None:
        """Rewrite partitions above the change threshold if their combined changes exceed ``min_changed_bytes``."""
        (base_folders, change_folders), policy = (
            _split_base_and_change_folders(folders),
            self.compaction,
        )
        base_sizes = self._partition_sizes(base_folders)
        change_sizes = self._partition_sizes(change_folders)
        to_compact = {
            part_id
            for part_id, size in change_sizes.items()
            if size > policy.max_changed_share * base_sizes[part_id]
        }
        if (
            sum(change_sizes[part_id] for part_id in to_compact)
            <= policy.min_changed_bytes
        ):
            return
        if len(base_folders) > policy.max_change_folders:
            # Also compact earlier partial snapshots to limit the number of folders a reader opens.
            to_compact |= self._stored_partitions(base_folders[1:])
        self._write(
            self._resolved(folders, to_compact),
            _FULL if to_compact == self._stored_partitions(folders) else _PARTIAL,
        )

    def _size(self, folders: Sequence[_WriteFolder]) -> int:
        return sum(files.size_in_bytes(self.spark, folder.path) for folder in folders)

    def _partition_sizes(self, folders: Sequence[_WriteFolder]) -> Counter:
        """Return bytes per partition. Spark handles the potentially large listing without opening any files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        part_id = (
            regexp_extract("path", rf"/{_PARTITION_COLUMN}=(-?\d+)/[^/]+$", 1)
            .cast("int")
            .alias(_PARTITION_COLUMN)
        )
        file_sizes = union_all(
            _exclude_partitions(
                reader.load(folder.path).select(part_id, "length"), folder.outdated
            )
            for folder in folders
        )
        return Counter(
            dict(file_sizes.groupBy(_PARTITION_COLUMN).sum("length").collect())
        )

    def _write(self, rows: DataFrame, kind: str) -> None:
        write_no = 1 + max((folder.number for folder in self._all_folders()), default=0)
        folder = f"{self.path}/{_WRITES_FOLDER}/{write_no:010d}-{kind}"
        skip_shuffle = (
            self.few_partitions and kind == _FULL and not fits_broadcast(rows)
        )
        rows = _with_write_no(rows, write_no)
        partition_by = None
        if self._partition:
            rows = rows.withColumn(_PARTITION_COLUMN, expr(self._partition))
            partition_by = _PARTITION_COLUMN
            if not skip_shuffle:
                # Rebalancing writes one file per small partition and splits large ones across tasks and files.
                rows = rows.hint("rebalance", _PARTITION_COLUMN)
        writer = table_writer(rows).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with unsorted_partitions(rows.sparkSession) if skip_shuffle else nullcontext():
            writer.save(folder, partitionBy=partition_by)

    def _all_folders(self) -> list[_WriteFolder]:
        """List all write folders, including uncommitted ones, newest first."""
        writes_path = f"{self.path}/{_WRITES_FOLDER}"
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            sorted(files.list_entry_names(self.spark, writes_path), reverse=True),
        )
        return [
            _WriteFolder(f"{writes_path}/{match[0]}", int(match[1]), match[2])
            for match in matches
            if match
        ]

    def _current_folders(self) -> list[_WriteFolder]:
        """List the latest full snapshot followed by later active folders. Empty if there is no full snapshot."""
        active_folders = []
        superseded_partitions = frozenset()
        older_changes_merged = False
        for candidate in self._all_folders():
            if (older_changes_merged and not candidate.is_copy) or not files.exists(
                self.spark, f"{candidate.path}/_SUCCESS"
            ):
                continue
            folder = replace(candidate, outdated=superseded_partitions)
            if folder.kind == _FULL:
                return [folder, *active_folders]
            if not superseded_partitions or self._stored_partitions([folder]):
                active_folders.insert(0, folder)
            if folder.kind == _PARTIAL:
                superseded_partitions |= self._stored_partitions([folder])
            older_changes_merged |= folder.kind == _MERGED
        return []

    def _required_folders(self) -> list[_WriteFolder]:
        folders = self._current_folders()
        if not folders:
            raise MissingInputError(
                f"There is no keyed table at {self.path}. Load its snapshot first."
            )
        return folders


def _split_base_and_change_folders(
    folders: Sequence[_WriteFolder],
) -> tuple[list[_WriteFolder], list[_WriteFolder]]:
    return [folder for folder in folders if folder.is_copy], [
        folder for folder in folders if not folder.is_copy
    ]


def _exclude_partitions(rows: DataFrame, partitions: frozenset[int]) -> DataFrame:
    return (
        rows.filter(~col(_PARTITION_COLUMN).isin(sorted(partitions)))
        if partitions
        else rows
    )


def _with_deleted_flag(rows: DataFrame) -> DataFrame:
    return rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))


def _with_write_no(rows: DataFrame, write_no: int) -> DataFrame:
    return _with_deleted_flag(rows).withColumn(_WRITE_NO, lit(write_no))

"""Parquet-backed output tables with atomic writes.

Spark's overwrite mode deletes existing data before writing, so a failed run loses the table, and a
table cannot be overwritten by a query that reads from it. Here, each write goes to a new numbered
directory and is committed once Spark writes its ``_SUCCESS`` marker. Files are never deleted;
``superseded`` lists the directories that a retention policy may expire. Each table supports only
one writer at a time.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.joins import Lookup

# Base write kinds: full overwrite, append, compacted recent batches, snapshot with merges applied.
# Delta write kinds: changes from a single merge, combined changes from all merges so far.
_FULL = "full"
_ADDED = "added"
_GATHERED = "gathered"
_COMPACTED = "compacted"
_CHANGED, _COMBINED = "changed", "combined"
_VERSION, _DELETED = "_version", "_deleted"

# Combine deltas once this many accumulate, to bound the merge-on-read cost. The full table is
# rewritten only when they change more than this fraction of its rows.
_MOST_MERGES = 24
_MAX_CHANGED_FRACTION = 0.25

# Compact this many micro-batches into one write, to limit the number of files readers open.
_MOST_BATCHES = 100


class _Write(NamedTuple):
    number: int
    kind: str
    path: str


class StoredTable:
    """The table ``name`` in ``folder``. Merges use the first column as the key.

    Until the table is first overwritten, reads also include ``name.parquet`` if it exists there.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        # As the only writer, this instance can list the directory once and track writes in memory.
        self._in_use: list[_Write] | None = None

    def exists(self) -> bool:
        return bool(self._writes())

    def read(self) -> DataFrame:
        df = self._rows_and_deletions()
        if _DELETED in df.columns:
            df = df.where(~F.col(_DELETED).eqNullSafe(True))
        return df.drop(_VERSION, _DELETED)

    def read_unmerged(self) -> DataFrame:
        """Read the snapshot written by the most recent ``replace``."""
        return self._load(self._last_replacement())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows, read back from storage."""
        return self._write(df, _FULL)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the new rows, read back from storage."""
        return self._write(df, _ADDED)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if an earlier attempt committed it."""
        if batch_id < self._next_number():
            # Upstream stateful operators commit their state only if the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        self._write(df, _ADDED, batch_id)
        batches = [write for write in self._known_writes() if write.kind == _ADDED]
        if len(batches) >= _MOST_BATCHES:
            self._write(self._load(batches).hint("rebalance"), _GATHERED, batch_id)

    def merge(
        self,
        df: DataFrame,
        columns: Sequence[str],
        version: Column,
        deleted: Column | bool = False,
    ) -> None:
        """Upsert ``columns`` from ``df`` by key, or delete the key where ``deleted`` is true.

        Only the changes are written. The highest ``version`` ever merged for a key takes
        precedence, so late, out-of-order and duplicate merges are safe. Other columns are unchanged.
        """
        metadata_columns = version.alias(_VERSION), F.lit(deleted).alias(_DELETED)
        self._write(df.select(*columns, *metadata_columns), _CHANGED)
        base_writes, delta_writes = _get_active_writes(self._known_writes())
        if len(delta_writes) >= _MOST_MERGES:
            combined_df = self._write(
                _get_latest_changes(self._load(delta_writes)), _COMBINED
            )
            if (
                base_writes
                and combined_df.count()
                > _MAX_CHANGED_FRACTION * self._load(base_writes).count()
            ):
                self.compact()

    def compact(self) -> None:
        """Rewrite the table with all deltas applied, keeping tombstones to reject late changes."""
        self._write(self._rows_and_deletions(), _COMPACTED)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer use."""
        base_writes, delta_writes = _get_active_writes(self._writes())
        in_use = {*base_writes, *delta_writes, *self._last_replacement()}
        return [write.path for write in self._writes() if write not in in_use]

    def _rows_and_deletions(self) -> DataFrame:
        base_writes, delta_writes = _get_active_writes(self._writes())
        base_dfs = [self._load(base_writes)] if base_writes or not delta_writes else []
        is_replaced = any(write.kind in (_FULL, _COMPACTED) for write in base_writes)
        if not is_replaced and matching_paths(self.spark, f"{self.path}.parquet"):
            base_dfs.insert(0, self.spark.read.parquet(f"{self.path}.parquet"))
        if not delta_writes:
            return reduce(DataFrame.unionByName, base_dfs)
        changes = _get_latest_changes(self._load(delta_writes))
        return (
            _apply_changes(changes, reduce(DataFrame.unionByName, base_dfs))
            if base_dfs
            else changes
        )

    def _load(self, writes: list[_Write]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"No table is stored at {self.path}.")
        return self.spark.read.parquet(*(write.path for write in writes))

    def _write(self, df: DataFrame, kind: str, number: int | None = None) -> DataFrame:
        number = self._next_number() if number is None else number
        known_writes = self._known_writes()
        path = f"{self.path}/{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        self._in_use = sorted(
            chain(*_get_active_writes([*known_writes, _Write(number, kind, path)]))
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def _known_writes(self) -> list[_Write]:
        if self._in_use is None:
            self._in_use = sorted(chain(*_get_active_writes(self._writes())))
        return self._in_use

    def _next_number(self) -> int:
        return max((write.number + 1 for write in self._known_writes()), default=0)

    def _last_replacement(self) -> list[_Write]:
        return [write for write in self._writes() if write.kind == _FULL][-1:]

    def _writes(self) -> list[_Write]:
        """List the committed writes, oldest first."""
        writes = []
        for marker in matching_paths(self.spark, f"{self.path}/[0-9]*-*-*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            number_str, kind, _ = path.rpartition("/")[2].split("-")
            writes.append(_Write(int(number_str), kind, path))
        return sorted(writes)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [status.getPath().toString() for status in statuses or ()]


def _get_active_writes(writes: list[_Write]) -> tuple[list[_Write], list[_Write]]:
    """Return the active base writes and the delta writes to apply on top of them."""
    writes = _writes_since_last(writes, _FULL, _COMPACTED)
    recent_writes = set(_writes_since_last(writes, _GATHERED))
    writes = [
        write for write in writes if write.kind != _ADDED or write in recent_writes
    ]
    base_writes = [write for write in writes if write.kind not in (_CHANGED, _COMBINED)]
    delta_writes = [write for write in writes if write.kind in (_CHANGED, _COMBINED)]
    return base_writes, _writes_since_last(delta_writes, _COMBINED)


def _writes_since_last(writes: list[_Write], *kinds: str) -> list[_Write]:
    return writes[
        max((i for i, write in enumerate(writes) if write.kind in kinds), default=0) :
    ]


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    key, *columns = changes.columns
    latest_df = changes.groupBy(key).agg(
        F.max_by(F.struct(*columns), _VERSION).alias("_change")
    )
    return latest_df.select(key, "_change.*")


def _apply_changes(changes: DataFrame, base_df: DataFrame) -> DataFrame:
    """Apply ``changes`` (one per key) to ``base_df``, shuffling it only for large change sets."""
    key, *columns = changes.columns
    change_lookup = Lookup(
        changes.select(key, F.struct(*columns).alias("_change")), [key]
    )
    if change_lookup.is_small:
        existing_keys = F.broadcast(change_lookup.matching(base_df.select(key)))
        inserts_df = change_lookup.table.join(existing_keys, key, "left_anti")
        joined_df = change_lookup.attach(base_df).unionByName(
            inserts_df, allowMissingColumns=True
        )
    else:
        joined_df = base_df.join(change_lookup.table, key, "full")
    change = F.col("_change")
    should_apply = change.isNotNull()
    if _VERSION in base_df.columns:
        should_apply &= F.col(_VERSION).isNull() | (change[_VERSION] >= F.col(_VERSION))
    merged_columns = {
        name: F.when(should_apply, change[name]).otherwise(
            F.col(name) if name in base_df.columns else None
        )
        for name in columns
    }
    return joined_df.withColumns(merged_columns).drop("_change")

"""Versioned Parquet tables with atomic writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lit, row_number
from pyspark.sql.types import StructType

from askmill.sources import folders
from askmill.sources.key_ranges import build_key_range_filter
from askmill.sources.tables import create_small_table

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of numbered Parquet versions, each visible only once committed.

    A version is either a full snapshot or a change set, so the cost of an upsert scales with the
    batch size rather than the table size. After ``max_change_sets`` upserts the table is
    compacted to limit read amplification. Compacted rows are sorted by key, so a lookup scans
    only the requested key ranges.

    An interrupted write leaves the previous version readable. A job that computes version ``n``
    from ``read(before=n)`` is idempotent, so a streaming batch ID can serve as the version.
    Concurrent writers are not supported.

    ``initial`` is the path of a plain Parquet base table, which may still be appended to.
    While the change sets total at most ``max_broadcast_keys`` rows, reads broadcast their keys to
    avoid shuffling the base table. ``compression`` overrides the session's Parquet codec.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    initial: str | None = None
    max_change_sets: int = 16
    max_broadcast_keys: int = 0
    compression: str | None = None

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        layers = self._layers()
        return layers[0][0] if layers else None

    def publish(self, version: int, df: DataFrame) -> None:
        """Replace the table contents by writing ``df`` as a full snapshot."""
        self._write(version, _SNAPSHOT, df.orderBy(*self.key) if self.key else df)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self._write(version, _CHANGES, df.sortWithinPartitions(*self.key))
        if sum(kind == _CHANGES for _, kind in self._layers()) > self.max_change_sets:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into one, or into the snapshot once they reach half its size.

        This defers a full rewrite until the changes are comparable in size to the table.
        """
        layers = self._layers()
        change_layers = [layer for layer in layers if layer[1] != _SNAPSHOT]
        if len(change_layers) < 2:
            return
        sizes = [
            folders.size_in_bytes(self.spark, self._folder(*layer)) for layer in layers
        ]
        version = layers[0][0]
        if self.initial is None and 3 * sum(sizes[: len(change_layers)]) >= sum(sizes):
            self.publish(version, self.read())
        else:
            change_dfs = [self._scan(self._folder(*layer)) for layer in change_layers]
            self._write(version, _MERGED, self._newest_rows(change_dfs, in_order=True))

    def expire(self, keep_previous: bool = True) -> list[str]:
        """Delete superseded versions written by this application; return the paths of the rest.

        Jobs that may retry their last batch must set ``keep_previous``.
        """
        retained = self._layers()
        if not retained:
            return []
        if keep_previous:
            retained += self._layers(before=retained[0][0])
        superseded = [
            v for v in self._versions(retained[0][0] + 1) if v not in retained
        ]
        return folders.delete_owned_folders(
            self.spark, [self._folder(*v) for v in superseded]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._overlay(*self._scans(before))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` whose key appears in ``keys``."""
        pruned_df = self.read(before).filter(build_key_range_filter(keys, self.key[0]))
        return self._match(pruned_df, keys, "left_semi")

    def lookup_few(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`lookup`, but broadcast a small key set to avoid shuffling unmatched rows."""
        matched = (
            self._match(df, broadcast(keys), "left_semi") for df in self._scans(before)
        )
        return self._overlay(*matched)

    def _scans(self, before: int | None) -> list[DataFrame]:
        """Return the base DataFrame followed by the change sets, newest first."""
        layers = self._layers(before)
        has_snapshot = bool(layers) and layers[-1][1] == _SNAPSHOT
        base_df = self._scan(
            self._folder(*layers.pop()) if has_snapshot else self.initial
        )
        return [base_df, *(self._scan(self._folder(*layer)) for layer in layers)]

    def _versions(self, before: int | None) -> list[tuple[int, str]]:
        """List ``(version, kind)`` for each version folder, newest first."""
        parts = (
            name.partition("-") for name in folders.list_names(self.spark, self.path)
        )
        parsed = [
            (int(n), kind)
            for n, _, kind in parts
            if kind in (_CHANGES, _MERGED, _SNAPSHOT)
        ]
        return sorted(
            (v for v in parsed if before is None or v[0] < before), reverse=True
        )

    def _layers(self, before: int | None = None) -> list[tuple[int, str]]:
        """List the committed versions that make up the table, from newest back to a snapshot."""
        layers = []
        for version, kind in self._versions(before):
            is_compacted = (
                bool(layers) and layers[-1][1] == _MERGED and kind != _SNAPSHOT
            )
            if not is_compacted and folders.is_complete(
                self.spark, self._folder(version, kind)
            ):
                layers.append((version, kind))
                if kind == _SNAPSHOT:
                    break
        return layers

    def _newest_rows(
        self, change_dfs: Sequence[DataFrame], in_order: bool = False
    ) -> DataFrame:
        if len(change_dfs) == 1:
            return change_dfs[0]
        dfs_with_age = [
            scan.withColumn("_age", lit(age)) for age, scan in enumerate(change_dfs)
        ]
        df = reduce(DataFrame.unionByName, dfs_with_age)
        if (
            in_order
        ):  # Range partitioning lets the window and the sort share one shuffle
            df = df.repartitionByRange(*self.key)
        row_num = row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
        latest = (
            df.withColumn("_place", row_num)
            .filter(col("_place") == 1)
            .drop("_age", "_place")
        )
        return latest.sortWithinPartitions(*self.key) if in_order else latest

    def _overlay(self, base_df: DataFrame, *change_dfs: DataFrame) -> DataFrame:
        if not change_dfs:
            return base_df
        keys = reduce(
            DataFrame.unionByName, (df.select(*self.key) for df in change_dfs)
        )
        if self.max_broadcast_keys and keys.count() <= self.max_broadcast_keys:
            keys = broadcast(keys)
        return self._match(base_df, keys, "left_anti").unionByName(
            self._newest_rows(change_dfs)
        )

    def _match(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_keys = keys.select([col(name).alias(f"_{name}") for name in self.key])
        return df.join(
            join_keys, [col(k).eqNullSafe(col(f"_{k}")) for k in self.key], how
        )

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:012d}-{kind}"

    def _scan(self, folder: str | None) -> DataFrame:
        if folder is None:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        options = {"compression": self.compression} if self.compression else {}
        folders.write_output(self._conform(df), self._folder(version, kind), **options)

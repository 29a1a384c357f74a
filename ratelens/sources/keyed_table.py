"""A merge-on-read Parquet table whose upsert and delete cost scales roughly with changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.sources.store import ArtifactStore

DELETED = "_deleted"
ROWS_PER_RANGE = 1_000_000


class KeyedTable:
    """A table with one row per key, stored as snapshots plus a change log.

    Snapshots are partitioned into buckets (`_range`) by key hash. Each version is written to
    its own directory and becomes visible only once committed, so readers never see a partial
    version and an interrupted write can safely be retried. Every `compact_every` versions, the
    changes are compacted into new snapshots of the affected buckets. Old versions are never
    deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self._store = ArtifactStore(spark, path)

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing is stored yet."""
        subdirs = ("changes", "snapshots")
        return next(
            (version for subdir in subdirs for version in self._store.versions(subdir)),
            None,
        )

    def create(self, rows: DataFrame, expected_rows: int = 0) -> None:
        """Write `rows` as version 0 unless the table already exists.

        `expected_rows` determines the number of buckets.
        """
        if self.version() is None:
            schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
            layout = {
                "n_ranges": expected_rows // ROWS_PER_RANGE + 1,
                "columns": schema_ddl,
            }
            self._store.write_note("layout", layout)
            self._write_snapshot(0, rows.withColumn(DELETED, F.lit(False)))

    def commit(self, version: int, rows: DataFrame) -> None:
        """Upsert `rows` as `version`, unless the table is already at or past that version.

        The table must exist. A row whose optional `_deleted` column is true deletes its key.
        """
        if version <= self.version():
            return
        changes_df = (
            rows if DELETED in rows.columns else rows.withColumn(DELETED, F.lit(False))
        )
        self._store.write_table(f"changes/_version={version}", changes_df)
        if len(change_paths := self._recent_changes()) >= self.compact_every:
            # Write tombstones too, so that an emptied bucket still gets a new snapshot.
            affected_buckets = self._ranges_of(self.spark.read.parquet(*change_paths))
            self._write_snapshot(version, self._newest_rows(affected_buckets))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that the keys in `near` hash to.

        The returned DataFrame is pinned to this version and unaffected by later commits.
        """
        return (
            self._newest_rows(self._ranges_of(near))
            .filter(f"NOT {DELETED}")
            .drop(DELETED)
        )

    @cached_property
    def _layout(self) -> dict:
        if not (layout := self._store.read_note("layout")):
            raise FileNotFoundError(f"no table at {self.path}")
        return layout

    def _range(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._layout["n_ranges"]))

    def _ranges_of(self, rows: DataFrame | None) -> set[int]:
        if rows is None or self._layout["n_ranges"] == 1:
            return set(range(self._layout["n_ranges"]))
        return {bucket for (bucket,) in rows.select(self._range()).distinct().collect()}

    def _recent_changes(self) -> list[str]:
        uncompacted_versions = self._store.versions(
            "changes", after=next(self._store.versions("snapshots"))
        )
        return [
            self._store.path(f"changes/_version={version}")
            for version in uncompacted_versions
        ]

    def _write_snapshot(self, version: int, rows: DataFrame) -> None:
        rows = rows.withColumn("_range", self._range())
        rows = (
            rows.hint("rebalance", "_range") if self._layout["n_ranges"] > 1 else rows
        )
        self._store.write_table(
            f"snapshots/_version={version}", rows, partition_by=["_range"]
        )

    def _newest_rows(self, buckets: set[int]) -> DataFrame:
        """Return the latest row per key in `buckets`, with tombstones since the last snapshot."""
        remaining = {f"_range={bucket}" for bucket in buckets}
        snapshot_paths = []
        for snapshot_dir in (
            f"snapshots/_version={version}"
            for version in self._store.versions("snapshots")
        ):
            matched = remaining.intersection(self._store.children(snapshot_dir))
            snapshot_paths += [
                self._store.path(f"{snapshot_dir}/{partition}") for partition in matched
            ]
            if not (remaining := remaining - matched):
                break
        schema_ddl = f"{self._layout['columns']}, {DELETED} boolean"
        base_df = (
            self.spark.read.schema(schema_ddl)
            .parquet(*snapshot_paths)
            .filter(f"NOT {DELETED}")
        )
        if not (change_paths := self._recent_changes()):
            return base_df

        reader = self.spark.read.option("basePath", self._store.path("changes"))
        changes_df = reader.schema(f"{schema_ddl}, _version long").parquet(
            *change_paths
        )
        if len(buckets) < self._layout["n_ranges"]:
            changes_df = changes_df.filter(self._range().isin(buckets))
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        unchanged_df = base_df.join(changes_df, join_condition, "left_anti")
        if len(change_paths) > 1:
            latest_row = F.max_by(F.struct(*base_df.columns), "_version").alias("row")
            changes_df = changes_df.groupBy(*self.keys).agg(latest_row).select("row.*")
        return unchanged_df.unionByName(changes_df.select(*base_df.columns))

"""Artifact storage for a run's tables, reports and documents."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelens.sources import filesystem
from ratelens.sources.scratch import new_scratch_path, observe

log = logging.getLogger(__name__)

# Use standard quoting and disable trimming so that any label round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ArtifactStore:
    """Named artifacts under one root. Writing an artifact overwrites it and logs its size."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> ArtifactStore:
        """Create an empty store under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the artifact has been committed."""
        return filesystem.is_committed(self.spark, self.path(name))

    def children(self, name: str) -> list[str]:
        return filesystem.children(self.spark, self.path(name))

    def versions(self, name: str, after: int = -1) -> Iterator[int]:
        """Yield each N > `after` for which `<name>/_version=N` is committed, newest first."""
        parts = (child.partition("_version=") for child in self.children(name))
        candidates = sorted(
            (int(version) for _, sep, version in parts if sep), reverse=True
        )
        return (n for n in candidates if n > after and self.has(f"{name}/_version={n}"))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Write `df` as Parquet and return its row count."""
        partition_cols = list(partition_by) or None
        return self._write(
            name,
            df,
            "parquet",
            partitionBy=partition_cols,
            partitionOverwriteMode="static",
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> int:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        return self._write(
            name,
            df,
            "parquet",
            partitionBy=list(partition_by),
            partitionOverwriteMode="dynamic",
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a committed Parquet artifact. Raise if it is missing or only partially written."""
        if not self.has(name):
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return self.spark.read.load(self.path(name), "parquet", self._schemas.get(name))

    def write_csv(self, name: str, df: DataFrame) -> int:
        """Write a report as CSV with a header. Part files preserve the sort order of `df`."""
        return self._write(name, df, "csv", **_CSV_DIALECT)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV report. Quoted empty fields are empty strings; unquoted ones are null."""
        null_sentinel = uuid.uuid4().hex
        return self.spark.read.csv(
            self.path(name),
            schema,
            multiLine=True,
            nullValue=null_sentinel,
            **_CSV_DIALECT,
        )

    def write_json(self, name: str, df: DataFrame) -> int:
        """Write `df` as JSON Lines with explicit nulls."""
        return self._write(name, df, "json", ignoreNullFields=False)

    def read_json(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(self.path(name), schema, mode="FAILFAST")

    def write_note(self, name: str, metadata: Mapping) -> None:
        """Write metadata to the sidecar file `<name>.json`."""
        filesystem.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(metadata)
        )

    def read_note(self, name: str) -> dict:
        """Read sidecar metadata, returning an empty dict if the file is missing or truncated."""
        path = self.path(f"{name}.json")
        if not filesystem.exists(self.spark, path):
            return {}
        try:
            return json.loads(filesystem.read_text(self.spark, path))
        except json.JSONDecodeError:
            return {}

    def _write(
        self, name: str, df: DataFrame, file_format: str, **options: object
    ) -> int:
        observed_df, observation = observe(df, n_rows=F.count("*"))
        observed_df.write.save(self.path(name), file_format, "overwrite", **options)
        self._schemas[name] = df.schema
        n_rows = observation.get["n_rows"]
        log.info(
            "wrote %d rows of %d columns to %s",
            n_rows,
            len(df.columns),
            self.path(name),
        )
        return n_rows

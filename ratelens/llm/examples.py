"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.columns import column, sanitize_text
from ratelens.sources.scratch import checkpoint

MAX_BYTES = 48 * 2**20
_SAMPLE_HASH_RANGE = 2**48


@dataclass(frozen=True)
class Examples:
    """Untruncated texts in pseudo-random order, weighted by the labelled rows each represents."""

    ids: np.ndarray
    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def where(self, mask: np.ndarray) -> Examples:
        texts = self.texts.filter(pa.array(mask, pa.bool_()))
        return Examples(self.ids[mask], texts, self.labels[mask], self.weights[mask])


def sample_examples(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int = MAX_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Examples:
    """Collect a stratified sample, splitting the `max_rows` and `max_bytes` limits evenly by label.

    `labels_df` contains the integer join key `id_col` and `label_col`; rows where either is null
    are ignored. Rows are sampled by key hash before the join, so the texts are scanned once and
    never shuffled. Empty texts are dropped, and texts are deduplicated within each label.
    """
    labelled_df = labels_df.select(
        column(id_col).cast("long").alias("id"), column(label_col).alias("label")
    )
    sampled_ids_df, label_counts = _sample_ids(labelled_df.dropna(), max_rows)
    candidates_df = checkpoint(
        docs.select(
            column(id_col).cast("long").alias("id"), column(text_col).alias("text")
        )
        .join(F.broadcast(sampled_ids_df), "id")
        .withColumn("text", sanitize_text("text"))
        .filter("text != ''")
        .withColumn("digest", F.xxhash64("text", "label"))
    )
    distinct_df = candidates_df.groupBy("digest", "label").agg(
        F.min("id").alias("id"), F.max(F.octet_length("text")).alias("size")
    )
    sampled_rows, bytes_by_label = [], Counter()
    for row in distinct_df.orderBy("digest").limit(max_rows).collect():
        if bytes_by_label[row.label] + row.size <= max_bytes // len(label_counts):
            bytes_by_label[row.label] += row.size
            sampled_rows.append(row)

    digests = pa.table(
        {"digest": pa.array([row.digest for row in sampled_rows], pa.int64())}
    )
    texts_df = candidates_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(digests)), "digest"
    )
    texts_table = (
        texts_df.select("digest", "text")
        .dropDuplicates(["digest"])
        .toArrow()
        .sort_by("digest")
    )
    sample_counts = Counter(row.label for row in sampled_rows)
    return Examples(
        np.array([row.id for row in sampled_rows], np.int64),
        texts_table["text"].combine_chunks().cast(pa.string()),
        np.array([row.label for row in sampled_rows]),
        np.array(
            [label_counts[row.label] / sample_counts[row.label] for row in sampled_rows]
        ),
    )


def _sample_ids(labelled_df: DataFrame, max_rows: int) -> tuple[DataFrame, dict]:
    """Return a sample of at most `max_rows` (id, label) rows and the total row count per label."""
    counts_df = labelled_df.groupBy("label").count()
    label_counts = dict(counts_df.limit(max_rows + 1).collect())
    if len(label_counts) > max_rows:
        raise ValueError(f"{max_rows} examples are too few to have one of every label")
    rows_per_label = max_rows // max(len(label_counts), 1)

    # Use a hash threshold to downsample each label to its quota plus headroom, avoiding a sort.
    fraction = F.lit(float(2 * rows_per_label + 20)) / F.col("count")
    candidates = (
        labelled_df.join(F.broadcast(counts_df), "label")
        .withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(_SAMPLE_HASH_RANGE)))
        .filter(F.col("draw") < fraction * _SAMPLE_HASH_RANGE)
        .select("id", "label", "draw")
        .distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("id", "ascending")])
    )
    indices = (
        candidates.to_pandas().groupby("label").head(rows_per_label).index.to_numpy()
    )
    return (
        labelled_df.sparkSession.createDataFrame(candidates.take(indices).drop("draw")),
        label_counts,
    )

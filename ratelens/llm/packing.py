"""Pack tokenised documents into fixed-length training sequences with little padding.

Each document first fills as many full sequences as possible. The remainder is split into short
pieces, and the pieces of a few hundred documents are bin-packed into sequences by multiway
differencing. Packing runs within each input partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.columns import column, sanitize_text
from ratelens.llm.differencing import fit_windows
from ratelens.llm.token_ids import TextEncoder

ID_BYTES = 4
_NUMERIC_COLUMNS = ("key", "start", "length", "doc_tokens", "sequence_id", "offset")
_TOKENS_PER_BATCH = 2**19
_SEQUENCE_BITS = 33


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    A smaller `max_piece` packs more evenly but splits more documents; it cannot exceed `capacity`.
    A task packs `pieces_at_once` pieces per batch, and up to twice as many in its final batch.
    """

    capacity: int = 1024
    max_piece: int = 512
    pieces_at_once: int = 512
    end_id: int = 0


class _Piece(NamedTuple):
    key: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece. Each token is in exactly one piece.

    Each row has the integer `key`, the piece's `start` and `length` within the document's
    `doc_tokens`, its `sequence_id`, its `offset` in that sequence, and its token `ids` as
    little-endian 32-bit integers. Other columns are dropped.

    `end_id` is appended to every document, so a null or empty text is one token. Duplicate rows
    are packed separately, and null keys are preserved. Packing depends only on which rows are in
    the partition, so task retries are deterministic. Equal-length pieces are ordered by key and
    text. Empty input gives an empty result. `tokenizer_path` is a local file on the machine that
    submits the job.
    """
    if not 0 < settings.max_piece <= settings.capacity:
        raise ValueError("max_piece must be from 1 to the capacity")
    input_df = docs.select(
        column(key).cast("long").alias("key"), sanitize_text(text).alias("text")
    )
    packer = partial(
        _pack_partition, encoder=TextEncoder.open(tokenizer_path), settings=settings
    )
    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    partition_base_id = F.shiftleft(F.spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return (
        input_df.sortWithinPartitions("key", "text")
        .mapInArrow(packer, schema)
        .withColumn("sequence_id", partition_base_id + F.col("sequence_id"))
        .withColumnRenamed("key", key)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, ready for a data loader.

    `ids` is padded to `capacity` unless the token count `n_tokens` is a power of two. `boundaries`
    lists the start offset of each piece, for masking attention between documents.
    """
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little") * capacity)
    n_padding = F.expr(f"int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))")
    concatenated_ids = F.expr(
        "aggregate(parts.ids, X'', (ids, part) -> concat(ids, part))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.offset").alias("boundaries"),
            F.concat(
                concatenated_ids, F.substring(padding, 1, n_padding * ID_BYTES)
            ).alias("ids"),
        )
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    eos_token = np.array([settings.end_id], "<u4")
    documents = (
        (key.as_py(), np.concatenate([encoder.encode(text.as_py()), eos_token]))
        for batch in batches
        for key, text in zip(batch["key"], batch["text"])
    )
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    sequences_per_batch = _TOKENS_PER_BATCH // settings.capacity + 1
    for sequence_batch in batched(
        enumerate(_fill_sequences(documents, settings)), sequences_per_batch
    ):
        rows = [
            (key, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes())
            for sequence_id, pieces in sequence_batch
            for (key, start, doc_tokens, ids), offset in zip(
                pieces, accumulate((len(piece.ids) for piece in pieces), initial=0)
            )
        ]
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _fill_sequences(
    documents: Iterable[tuple[int | None, np.ndarray]], settings: PackingSettings
) -> Iterator[list[_Piece]]:
    """Yield the list of pieces in each packed sequence."""
    capacity = settings.capacity
    batch_size = settings.pieces_at_once
    buffer = []
    for key, ids in documents:
        remainder_start = len(ids) - len(ids) % capacity
        for start in range(0, remainder_start, capacity):
            yield [_Piece(key, start, len(ids), ids[start : start + capacity])]
        for start in range(remainder_start, len(ids), settings.max_piece):
            buffer.append(
                _Piece(key, start, len(ids), ids[start:][: settings.max_piece].copy())
            )
        while len(buffer) >= 2 * batch_size:
            yield from _balance_pieces(buffer[:batch_size], capacity)
            del buffer[:batch_size]
    yield from _balance_pieces(buffer, capacity)


def _balance_pieces(pieces: list[_Piece], capacity: int) -> Iterator[list[_Piece]]:
    for piece_indices in fit_windows([len(piece.ids) for piece in pieces], capacity):
        yield [pieces[i] for i in piece_indices]

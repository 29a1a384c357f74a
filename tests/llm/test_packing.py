"""Tests for Karmarkar-Karp differencing and sequence packing against reference implementations."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm import packing, queries
from ratelens.llm.differencing import balance_windows, fit_windows
from ratelens.llm.token_ids import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose
from tests.support import get_physical_plan, read_records, records


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def encode_texts(tokenizer_path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_validated_sequence_lengths(
    pieces: list[dict], capacity: int = 1024
) -> dict[int, int]:
    """Return each sequence's length, asserting its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize(
    ("n_sizes", "n_windows"), [(1, 3), (9, 1), (30, 2), (50, 7), (200, 90)]
)
def test_balance_windows_matches_reference_karmarkar_karp(n_sizes, n_windows):
    sizes = random.Random(n_sizes).sample(range(1, 10**12), n_sizes)
    partitions = [[0] * (n_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, first, second = sorted(
            partitions, key=lambda sums: sums[-1] - sums[0]
        )
        partitions.append(sorted(map(sum, zip(first, reversed(second)))))

    windows = balance_windows(sizes, n_windows)
    assert sorted(total for total, _ in windows) == [
        total for total in partitions[0] if total
    ]
    assert all(total == sum(sizes[i] for i in members) for total, members in windows)
    assert sorted(i for _, members in windows for i in members) == list(range(n_sizes))


def test_fit_windows_adds_windows_until_all_items_fit():
    assert sorted(fit_windows([6, 6, 6], 10)) == [[0], [1], [2]]
    assert sorted(fit_windows([7, 6, 4, 3], 10)) == [[0, 3], [1, 2]]
    assert fit_windows([], 10) == []


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    rng = random.Random(0)
    symbols = [
        *"    aB7.'\n\r\té\u00a0\u2003\u180e\x1c\x85ж漢😀²\0",
        "'s",
        "'LL",
        "the",
        "==",
    ]
    texts = [
        "".join(rng.choices(symbols, k=i % 50)) for i in range(3000)
    ] + EDGE_CASE_TEXTS[1:]
    encoder = TextEncoder.open(resolve_tokenizer_path(name))
    assert (encoder.ranks is not None) == (name == queries.PACKING_TOKENIZER)
    assert [encoder.encode(text).tolist() for text in texts] == encode_texts(
        resolve_tokenizer_path(name), texts
    )


def test_packs_each_sample_token_exactly_once_with_little_padding(
    spark, medium_dir, path
):
    rows = read_records(medium_dir, "documents")
    encoded = encode_texts(path, [row["text"] for row in rows])
    expected_ids = {
        row["doc_id"]: np.array([*ids, 0], "<u4") for row, ids in zip(rows, encoded)
    }
    packed_df = queries.packed_pieces(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(packed_df)

    pieces = records(packed_df, "doc_id", "start")
    token_counts = Counter()
    for piece in pieces:
        ids, start = expected_ids[piece["doc_id"]], token_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
        assert piece["ids_crc32"] == zlib.crc32(ids[start : start + piece["length"]])
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    assert (
        token_counts.total() / (1024 * len(get_validated_sequence_lengths(pieces)))
        > 0.99
    )


def test_edge_case_rows_are_packed_into_padded_sequences(spark, path):
    settings = packing.PackingSettings(capacity=100, max_piece=100, pieces_at_once=2)
    packed_df = packing.pack_documents(
        documents(spark, EDGE_CASE_ROWS).repartition(3, "doc_id"), path, settings
    )
    pieces = records(packed_df, "sequence_id", "offset")
    actual_tokens = Counter(
        (piece["doc_id"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert actual_tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in zip(doc_ids, encode_texts(path, texts))
        for indexed_token in enumerate([*ids, 0])
    )

    pieces_by_sequence = defaultdict(list)
    for piece in pieces:
        pieces_by_sequence[piece["sequence_id"]].append(piece)
    sequences = records(packing.assemble_sequences(packed_df, capacity=100, pad_id=9))
    assert {
        row["sequence_id"]: row["n_tokens"] for row in sequences
    } == get_validated_sequence_lengths(pieces, 100)
    for row in sequences:
        sequence_pieces, n_tokens = (
            pieces_by_sequence[row["sequence_id"]],
            row["n_tokens"],
        )
        padding = b"" if n_tokens.bit_count() == 1 else b"\x09\0\0\0" * (100 - n_tokens)
        assert (
            row["ids"] == b"".join(piece["ids"] for piece in sequence_pieces) + padding
        )
        assert row["boundaries"] == [piece["offset"] for piece in sequence_pieces]


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    docs = documents(spark, [(i % 7, prose(i, i)) for i in range(200)]).coalesce(1)
    first, second = (
        records(packing.pack_documents(df, path), "sequence_id", "offset")
        for df in (docs, docs.sortWithinPartitions(F.desc("text")).checkpoint())
    )
    assert first == second


def test_empty_corpus_produces_no_sequences(spark, path):
    assert (
        packing.assemble_sequences(
            packing.pack_documents(documents(spark, []), path)
        ).collect()
        == []
    )

"""SentencePiece encoding and decoding, backed by the tokenizers library.

In most models, tokens never cross word boundaries. A text's ids are then the concatenation of its
words' ids, so each distinct word in a batch is encoded only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, islice
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratelens.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
    to_struct_array,
    to_utf8_bytes,
)
from ratelens.llm.columns import column, sanitize_text, with_struct_fields
from ratelens.llm.piece_model import SPACE_MARKER, PieceModel
from ratelens.llm.token_ids import load_tokenizer

_SLICE_BYTES = 10 * 2**20
_WORDS_PER_BATCH = 2048
_WORDS_PER_PHRASE = 16
_RUNS_PER_DECODE_BATCH = 64
# Visible ASCII and two-byte UTF-8 characters from U+00C0 up. No normaliser removes these.
_ORDINARY_CHAR_PATTERN = r"[!-~\x{C0}-\x{7FF}]"


def encode(
    docs: DataFrame,
    model_path: str,
    verify: bool = False,
    threads: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text into an `ids` column, in batches using `threads` threads per task.

    `model_path` is a local file on the driver. Null or empty text produces no ids, and control
    token names are treated as plain text. Output columns replace existing ones of the same name.
    Text is never truncated. All rows are preserved, including duplicates; empty input stays empty.

    `verify` adds two columns. `parity` is true if the sentencepiece library produces the same ids
    for every word. `round_trip` is true if the ids decode to the original text, which fails when
    the model's normaliser changes the text or the text contains the space marker.
    """
    codec = _Codec.open(model_path, threads, verify)
    check_cols = ["parity", "round_trip"] if verify else []

    @F.arrow_udf(
        ", ".join(["ids array<int>", *(f"{name} boolean" for name in check_cols)])
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            codec.encode(texts)
            for batch in batches
            for texts in slice_by_bytes(batch, _SLICE_BYTES)
        )

    return with_struct_fields(
        docs, encode_udf(sanitize_text(text_col)), ["ids", *check_cols]
    )


def decode(
    df: DataFrame, model_path: str, threads: int = 2, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids to text, adding or replacing the `decoded` column.

    A null array decodes to an empty string. Control tokens, null elements and out-of-range ids
    are skipped.
    """
    codec = _Codec.open(model_path, threads)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    max_id = len(codec.starts_word) - 1
    valid_ids = F.filter(
        F.coalesce(column(ids_col), F.array()),
        lambda token_id: token_id.between(0, max_id),
    )
    return df.withColumn("decoded", decode_udf(valid_ids.cast("array<int>")))


@dataclass
class _Codec:
    """Codec that ships its model to tasks in serialized form and builds its tokenizers lazily."""

    description: str
    by_word: bool
    prefix: str
    starts_word: np.ndarray
    threads: int
    original: bytes | None

    @staticmethod
    def open(model_path: str, threads: int, verify: bool = False) -> _Codec:
        model_bytes = Path(model_path).read_bytes()
        model = PieceModel.parse(model_bytes)
        return _Codec(
            model.tokenizer().to_str(),
            model.encodes_by_word,
            " " if model.dummy_prefix else "",
            np.array([piece.text.startswith(SPACE_MARKER) for piece in model.pieces]),
            threads,
            model_bytes if verify else None,
        )

    @cached_property
    def backend(self) -> Tokenizer:
        tokenizer = load_tokenizer(self.description, self.threads)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def witness(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.original)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        words, text_offsets = _split_words(texts, self.by_word)
        # Strip each word's leading space, since the model's own prefix replaces it.
        stripped_words = pc.utf8_slice_codeunits(words.dictionary, 1)
        is_plain = pc.match_substring_regex(
            stripped_words,
            rf"^{_ORDINARY_CHAR_PATTERN}+(\n{_ORDINARY_CHAR_PATTERN}+)*$",
        )
        word_groups = (
            (pc.invert(is_plain), 1),
            (is_plain, _WORDS_PER_PHRASE if self.by_word else 1),
        )
        encoded = [
            self._encode_words(word_batch, per_phrase)
            for mask, per_phrase in word_groups
            for word_batch in batched(
                stripped_words.filter(mask).to_numpy(zero_copy_only=False),
                _WORDS_PER_BATCH,
            )
        ]
        ids_by_word, parity_by_word = map(pa.concat_arrays, zip(*encoded))
        word_indices = (
            pc.sort_indices(pc.sort_indices(is_plain))
            .cast(pa.int32())
            .take(words.indices)
        )
        ordered_ids = ids_by_word.take(word_indices)
        ids = pa.ListArray.from_arrays(
            ordered_ids.offsets.take(text_offsets), ordered_ids.values
        )
        if self.original is None:
            return to_struct_array(ids=ids)
        ordered_parity = parity_by_word.take(word_indices).to_numpy(
            zero_copy_only=False
        )
        return to_struct_array(
            ids=ids,
            parity=np.logical_and.reduceat(ordered_parity, text_offsets[:-1]),
            round_trip=pc.equal(self.decode(ids), texts),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode rows in word-aligned chunks, rejoined with the prefix that decoding strips."""
        chunked_rows = list(map(self._runs, ids.to_numpy(zero_copy_only=False)))
        decoded_chunks = chain.from_iterable(
            self.backend.decode_batch([chunk.tolist() for chunk in chunks])
            for chunks in batched(chain(*chunked_rows), _RUNS_PER_DECODE_BATCH)
        )
        return pa.array(
            [
                self.prefix.join(islice(decoded_chunks, len(row)))
                for row in chunked_rows
            ],
            pa.string(),
        )

    def _runs(self, ids: np.ndarray) -> list[np.ndarray]:
        word_starts = np.flatnonzero(self.starts_word[ids])
        return np.split(ids, word_starts[_WORDS_PER_BATCH::_WORDS_PER_BATCH])

    def _encode_words(
        self, words: tuple[str, ...], per_phrase: int
    ) -> tuple[pa.Array, pa.Array]:
        """Return each word's ids and sentencepiece parity flag (always true without `verify`).

        It is cheaper to encode words as phrases and split the ids at the space markers. Falls back
        to one word at a time if the marker and word counts differ or the libraries disagree.
        """
        phrases = list(map(" ".join, batched(words, per_phrase)))
        encodings = self.backend.encode_batch_fast(phrases, add_special_tokens=False)
        actual_ids = [encoding.ids for encoding in encodings]
        expected_ids = (
            self.witness.encode(phrases, num_threads=1) if self.original else actual_ids
        )
        ids = np.fromiter(chain(*actual_ids), np.int32)
        if per_phrase == 1:
            return to_list_array(list(map(len, actual_ids)), ids), pa.array(
                map(eq, actual_ids, expected_ids)
            )
        word_starts = np.flatnonzero(self.starts_word[ids])
        if len(word_starts) != len(words) or actual_ids != expected_ids:
            return self._encode_words(words, per_phrase=1)
        return to_list_array(np.diff(word_starts, append=len(ids)), ids), pa.repeat(
            True, len(words)
        )


def _split_words(
    texts: pa.Array, split_on_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the space-prefixed words of all texts and each text's offset into those words.

    Splits only before a space with an ordinary character on both sides, so consecutive whitespace
    stays intact. If `split_on_spaces` is false, each text is treated as a single word.
    """
    data = np.frombuffer(b" ".join([b"\0\0", *to_utf8_bytes(texts)]) + b"\0", np.uint8)
    text_boundaries = 2 + lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    is_boundary = np.zeros(len(data), bool)
    if split_on_spaces:
        is_visible = (0x20 < data) & (data < 0x7F)
        is_two_byte_lead = (0xC3 <= data) & (data <= 0xDF)
        prev_is_ordinary = is_visible[1:-2] | is_two_byte_lead[:-3]
        next_is_ordinary = is_visible[3:] | is_two_byte_lead[3:]
        is_boundary[2:-1] = (
            prev_is_ordinary & (data[2:-1] == ord(" ")) & next_is_ordinary
        )
    is_boundary[text_boundaries] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_boundaries)

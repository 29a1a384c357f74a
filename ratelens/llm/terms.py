"""Vectorized word counting over batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratelens.llm.batches import slice_by_bytes


class SparseMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def where(self, mask: np.ndarray) -> SparseMatrix:
        return SparseMatrix(self.row[mask], self.term[mask], self.value[mask])


def count_words(texts: pa.Array) -> tuple[pa.Array, SparseMatrix]:
    """Return the vocabulary and the word counts for each text.

    A word is a lowercased sequence of letters, marks and digits.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    tokens = pc.ascii_split_whitespace(normalised)
    encoded = tokens.flatten().dictionary_encode()
    packed_keys = (
        pc.list_parent_indices(tokens).to_numpy() << 32 | encoded.indices.to_numpy()
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    matrix = SparseMatrix(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)
    return encoded.dictionary, matrix.where(
        matrix.term != pc.index(encoded.dictionary, "").as_py()
    )


def count_words_in_slices(texts: pa.Array) -> tuple[pa.Array, SparseMatrix]:
    """Run `count_words` slice by slice and merge the results, to limit peak memory."""
    vocabularies = []
    matrices = []
    row_offset = 0
    term_offset = 0
    for text_slice in slice_by_bytes(texts) if len(texts) else [texts]:
        vocabulary, counts = count_words(text_slice)
        vocabularies.append(vocabulary)
        matrices.append(
            np.array(
                [counts.row + row_offset, counts.term + term_offset, counts.value],
                np.int32,
            )
        )
        row_offset = row_offset + len(text_slice)
        term_offset = term_offset + len(vocabulary)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    row, term, value = np.hstack(matrices)
    return merged.dictionary, SparseMatrix(row, merged.indices.to_numpy()[term], value)

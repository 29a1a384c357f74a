"""Toxicity scoring with a k-nearest-neighbours (kNN) classifier.

Texts are TF-IDF vectors compared by exact cosine similarity. Abusive words are a small fraction of
a text, so with a full vocabulary the nearest neighbour would only share its topic. Features are
therefore word stems selected using the labels, as is standard for kNN (Yang and Pedersen, 1997).

The vocabulary also includes the empty stem, which matches every word. Its IDF is just the constant
added to all IDFs, and controls the weight of an incidental match in a long, non-toxic text.
Cross-validation selects that constant and calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.batches import (
    to_list_array,
    slice_by_bytes,
    to_struct_array,
    make_text_udf,
)
from ratelens.llm.block_max import BlockMaxIndex
from ratelens.llm.calibration import Sigmoid
from ratelens.llm.columns import (
    sanitize_text,
    unwrap_rows,
    with_struct_fields,
    wrap_rows,
)
from ratelens.llm.examples import MAX_BYTES, Examples, sample_examples
from ratelens.llm.fingerprints import simhashes
from ratelens.llm.terms import SparseMatrix, count_words, count_words_in_slices

_RESULT_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<example_id: bigint, cosine: double, toxic: boolean>>"
)
_FOLDS = 5
_NEAR_DUPLICATE_BITS = 10
# Added to each cosine distance so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.05


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `max_examples` and `max_bytes` limit the labelled texts that are indexed.

    A stem is selected as a term if it is more than `min_ratio` times as frequent in toxic texts
    as in non-toxic ones, with a log-likelihood ratio of at least `min_evidence`.
    """

    max_examples: int = 8000
    max_bytes: int = MAX_BYTES
    neighbours: int = 9
    stem_lengths: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8, 10)
    min_ratio: float = 2.5
    min_evidence: float = 5.0
    max_terms: int = 2000
    idf_constants: tuple[float, ...] = (0.003, 0.01, 0.03)


@dataclass(frozen=True)
class KnnClassifier:
    """A kNN classifier over indexed labelled examples. Terms with an `idf` of 0 are ignored."""

    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    toxic: np.ndarray
    size: int

    @classmethod
    def of(
        cls, counts: SparseMatrix, examples: Examples, idf: np.ndarray, size: int
    ) -> KnnClassifier:
        """Build the classifier, grouping examples by top term to keep block bounds tight."""
        vectors = tf_idf(counts, idf)
        top_term = np.full(len(examples), len(idf))
        top_weight = np.zeros(len(examples))
        np.maximum.at(top_weight, vectors.row, vectors.value)
        is_top = vectors.value == top_weight[vectors.row]
        np.minimum.at(top_term, vectors.row[is_top], vectors.term[is_top])
        order = np.lexsort((-top_weight, top_term))
        index = BlockMaxIndex.of(
            vectors._replace(row=np.argsort(order)[vectors.row]), len(idf)
        )
        return cls(idf, index, examples.ids[order], examples.labels[order] == 1, size)

    def vote(
        self, counts: SparseMatrix, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's toxic vote share, neighbour indices and cosine similarities."""
        indices, similarities = self.index.nearest(
            tf_idf(counts, self.idf), n_texts, self.size
        )
        weights = similarities / (1 - similarities + _MIN_DISTANCE)
        toxic_weight = (weights * np.append(self.toxic, False)[indices]).sum(axis=1)
        return toxic_weight / np.maximum(weights.sum(axis=1), 1), indices, similarities


@dataclass(frozen=True)
class ToxicityModel:
    stems: list[str]
    jury: KnnClassifier
    calibration: Sigmoid

    def predict(self, texts: pa.Array) -> pa.StructArray:
        counts = count_stems(*count_words(texts), self.stems)
        raw_scores, indices, similarities = self.jury.vote(counts, len(texts))
        has_neighbour = indices >= 0
        neighbours = to_struct_array(
            example_id=self.jury.ids[indices[has_neighbour]],
            cosine=similarities[has_neighbour],
            toxic=self.jury.toxic[indices[has_neighbour]],
        )
        matches = counts.where((counts.term > 0) & (self.jury.idf[counts.term] > 0))
        n_matches = np.bincount(matches.row, minlength=len(texts))
        return to_struct_array(
            score=self.calibration(raw_scores),
            terms=to_list_array(n_matches, pa.array(self.stems).take(matches.term)),
            neighbours=to_list_array(has_neighbour.sum(axis=1), neighbours),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents labelled 1 (toxic) or 0 in `labels`.

    Document frequencies are computed over all of `docs`. Other and null labels are ignored, and
    near-duplicate examples are deduplicated. With no labelled texts, every score is 0.5.
    """
    valid_labels = labels.filter(labels[label].isin(0, 1))
    limits = settings.max_examples, settings.max_bytes
    examples = _deduplicate_examples(
        sample_examples(docs, valid_labels, label, *limits, key_col, text_col)
    )
    folds = np.arange(len(examples)) % _FOLDS
    word_counts = count_words_in_slices(examples.texts)
    vocabularies = _select_informative_stems(
        *word_counts, examples.labels == 1, folds, settings
    )
    stems = sorted(set().union(*vocabularies))
    counts = count_stems(*word_counts, stems)
    base_idf = _compute_idf(docs.select(sanitize_text(text_col)), stems)

    def build_classifier(holdout_fold: int, idf_constant: float) -> KnnClassifier:
        idf = (base_idf + idf_constant) * [
            stem in vocabularies[holdout_fold] for stem in stems
        ]
        train_counts = counts.where(folds[counts.row] != holdout_fold)
        return KnnClassifier.of(train_counts, examples, idf, settings.neighbours)

    def cross_validate(idf_constant: float) -> tuple[float, float, Sigmoid]:
        raw_scores = sum(
            build_classifier(fold, idf_constant).vote(
                counts.where(folds[counts.row] == fold), len(examples)
            )[0]
            for fold in range(_FOLDS)
        )
        calibration = Sigmoid.fit(raw_scores, examples.labels, examples.weights)
        squared_error = (
            examples.weights @ (calibration(raw_scores) - examples.labels) ** 2
        )
        return squared_error, idf_constant, calibration

    _, idf_constant, calibration = min(map(cross_validate, settings.idf_constants))
    return ToxicityModel(stems, build_classifier(_FOLDS, idf_constant), calibration)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace `score`, `terms`, `neighbours` and `predicted` (score >= `threshold`, as 0/1).

    `score` is the probability that the text is toxic. `terms` lists the matched terms, and
    `neighbours` lists the voting examples, nearest first, with ties broken by index order.
    Null or wordless text has no neighbours and scores the same as text with no toxic votes.
    Long texts are not truncated. Duplicate rows are preserved; empty input stays empty.
    """
    prediction = make_text_udf(model.predict, _RESULT_SCHEMA)(sanitize_text(text_col))
    scored = with_struct_fields(docs, prediction, ["score", "terms", "neighbours"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score(wrap_rows(docs, text=sanitize_text(text_col)), model, threshold)
    return unwrap_rows(scored.filter("predicted = 0"), docs)


def count_stems(
    words: pa.Array, counts: SparseMatrix, stems: list[str]
) -> SparseMatrix:
    """Count the words starting with each stem, per text. `stems[0]` must be the empty stem."""
    n_words = np.bincount(counts.row, counts.value)
    packed_keys = [np.flatnonzero(n_words) * len(stems)]
    values = [n_words[n_words > 0]]
    for length in sorted(set(map(len, stems[1:]))):
        stem_lookup = pa.array(
            [stem if len(stem) == length else None for stem in stems], words.type
        )
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        word_to_term = pc.index_in(prefixes, stem_lookup).fill_null(-1).to_numpy()
        matches = counts.where((word_to_term >= 0)[counts.term])
        packed_keys.append(
            matches.row * np.int64(len(stems)) + word_to_term[matches.term]
        )
        values.append(matches.value)
    unique_keys, inverse = np.unique(np.concatenate(packed_keys), return_inverse=True)
    return SparseMatrix(
        *np.divmod(unique_keys, len(stems)),
        np.bincount(inverse, np.concatenate(values)),
    )


def tf_idf(counts: SparseMatrix, idf: np.ndarray) -> SparseMatrix:
    """Return L2-normalised TF-IDF vectors, whose dot products are cosine similarities."""
    row, term, count = counts.where(idf[counts.term] > 0)
    weights = count * idf[term]
    return SparseMatrix(row, term, weights / np.sqrt(np.bincount(row, weights**2))[row])


def _compute_idf(texts: DataFrame, stems: list[str]) -> np.ndarray:
    """Compute each stem's log inverse document frequency over texts with at least one word."""
    partial_counts = texts.mapInArrow(
        partial(_count_document_frequencies, stems=stems), "term bigint, n_texts bigint"
    )
    doc_freqs = np.zeros(len(stems))
    for term, total in partial_counts.groupBy("term").sum("n_texts").collect():
        doc_freqs[term] = total
    return np.log((doc_freqs.max() + 1) / (doc_freqs + 1))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], stems: list[str]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(stems), np.int64)
    for batch in batches:
        for texts in slice_by_bytes(batch.column(0)):
            np.add.at(doc_freqs, count_stems(*count_words(texts), stems).term, 1)
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "n_texts": doc_freqs[doc_freqs > 0]}
    )


def _deduplicate_examples(examples: Examples) -> Examples:
    """Drop same-label near duplicates, which would make every word of a toxic text look toxic."""
    fingerprints = pa.chunked_array(
        map(simhashes, slice_by_bytes(examples.texts)), pa.int64()
    )
    fingerprints = fingerprints.to_numpy().view(np.uint64)
    labels = examples.labels
    is_new = np.ones(len(examples), bool)
    for i, (fingerprint, label) in enumerate(zip(fingerprints, labels)):
        is_near_duplicate = (
            np.bitwise_count(fingerprints[:i] ^ fingerprint) <= _NEAR_DUPLICATE_BITS
        )
        is_new[i] = label not in labels[:i][is_near_duplicate]
    return examples.where(is_new)


def _select_informative_stems(
    words: pa.Array,
    counts: SparseMatrix,
    is_toxic: np.ndarray,
    folds: np.ndarray,
    settings: ToxicitySettings,
) -> list[set[str]]:
    """Select a vocabulary with each fold held out in turn, then a final one using all folds."""
    packed_keys = (counts.term * _FOLDS + folds[counts.row]) * 2 + is_toxic[counts.row]
    packed_keys, doc_freqs = np.unique(packed_keys, return_counts=True)
    word_ids, fold_label_keys = np.divmod(packed_keys, 2 * _FOLDS)
    candidates_by_fold = [[] for _ in range(_FOLDS + 1)]
    for length in settings.stem_lengths:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        packed_keys = stems.indices.to_numpy()[word_ids] * 2 * _FOLDS + fold_label_keys
        stem_counts = np.bincount(
            packed_keys, doc_freqs, len(stems.dictionary) * 2 * _FOLDS
        )
        stem_counts = stem_counts.reshape(-1, _FOLDS, 2)
        totals = stem_counts.sum(axis=0)
        repeated_ids = np.flatnonzero(stem_counts[:, :, 1].sum(axis=1) > 1)
        for holdout_fold, candidates in enumerate(candidates_by_fold):
            train_mask = np.arange(_FOLDS) != holdout_fold
            llr = _log_likelihood_ratio(
                train_mask @ stem_counts[repeated_ids],
                train_mask @ totals,
                settings.min_ratio,
            )
            is_significant = llr >= settings.min_evidence
            candidates += zip(
                -llr[is_significant],
                stems.dictionary.take(repeated_ids[is_significant]).to_pylist(),
            )
    return [
        _select_prefix_free_stems(candidates, settings.max_terms)
        for candidates in candidates_by_fold
    ]


def _log_likelihood_ratio(
    observed: np.ndarray, totals: np.ndarray, min_ratio: float
) -> np.ndarray:
    """Compute the binomial log-likelihood ratio of (clean, toxic) stem counts vs. `min_ratio`."""
    expected = (totals + 1) * [1, min_ratio]
    expected = observed.sum(axis=1, keepdims=True) * expected / expected.sum()
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return (observed * np.log(ratios)).sum(axis=1) * (ratios[:, 1] > 1)


def _select_prefix_free_stems(
    candidates: list[tuple[float, str]], max_terms: int
) -> set[str]:
    """Select the top-scoring prefix-free stems, plus the empty stem. Longer stems win ties."""
    selected, covered_prefixes = set(), set()
    for _, stem in sorted(
        candidates, key=lambda pair: (pair[0], -len(pair[1]), pair[1])
    ):
        prefixes = {stem[:length] for length in range(1, len(stem) + 1)}
        if (
            len(selected) < max_terms
            and stem not in covered_prefixes
            and not prefixes & selected
        ):
            selected.add(stem)
            covered_prefixes |= prefixes
    return selected | {""}

"""Compression-based text quality scoring.

One zstandard dictionary is trained on good examples and another on bad ones. Text that resembles
the good examples compresses better with the good dictionary. The margin, in bytes saved per byte
of text, is calibrated to a probability on held-out examples.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.batches import to_struct_array, make_text_udf, to_utf8_bytes
from ratelens.llm.calibration import Sigmoid
from ratelens.llm.columns import sanitize_text, with_struct_fields
from ratelens.llm.examples import MAX_BYTES, Examples, sample_examples

_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class QualitySettings:
    """Quality model settings. `max_examples` and `max_bytes` limit the size of the labelled sample.

    A long text compresses mostly against its own earlier content, so texts are compressed in
    chunks of at most `part_bytes` to keep margins comparable across lengths. Very short texts give
    noisy margins, so every margin is smoothed with a prior of `prior_bytes` of typical text.
    """

    max_examples: int = 6000
    max_bytes: int = MAX_BYTES
    dictionary_bytes: int = 2**18
    part_bytes: int = 2048
    prior_bytes: int = 64
    level: int = 3


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    settings: QualitySettings
    typical_margin: float = 0.0
    calibration: Sigmoid = Sigmoid()

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the good dictionary relative to the bad one, per byte of text."""
        good_compressor, bad_compressor = (
            _build_compressor(dictionary, self.settings.level)
            for dictionary in (self.good, self.bad)
        )
        margins = np.zeros(len(texts))
        prior_bytes = self.settings.prior_bytes
        for i, text in enumerate(to_utf8_bytes(texts)):
            if chunks := _split_text(text, self.settings.part_bytes):
                bytes_saved = sum(
                    len(bad_compressor.compress(chunk))
                    - len(good_compressor.compress(chunk))
                    for chunk in chunks
                )
                margins[i] = (bytes_saved + prior_bytes * self.typical_margin) / (
                    len(text) + prior_bytes
                )
        return margins

    def predict(self, texts: pa.Array) -> pa.StructArray:
        margins = self.margins(texts)
        return to_struct_array(score=self.calibration(margins), margin=margins)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> CompressionModel:
    """Train on a bounded sample of the documents labelled 1 (good) or 0 (bad) in `labels`.

    Other labels, including null, are ignored. With no labelled texts, every score is 0.5.
    """
    valid_labels = labels.filter(labels[label].isin(0, 1))
    sample_limits = settings.max_examples, settings.max_bytes
    return train(
        sample_examples(docs, valid_labels, label, *sample_limits, key, text), settings
    )


def train(examples: Examples, settings: QualitySettings) -> CompressionModel:
    """Train one dictionary per label and calibrate on a stratified holdout set."""
    is_holdout = np.zeros(len(examples), bool)
    for label in (0, 1):
        is_holdout[np.flatnonzero(examples.labels == label)[1::_CALIBRATION_STRIDE]] = (
            True
        )
    positives, negatives = (
        examples.where(~is_holdout & (examples.labels == label)) for label in (1, 0)
    )
    model = CompressionModel(
        _train_dictionary(positives, settings),
        _train_dictionary(negatives, settings),
        settings,
    )
    holdout = examples.where(is_holdout)
    if len(holdout):
        mean_margin = np.average(model.margins(holdout.texts), weights=holdout.weights)
        model = replace(model, typical_margin=float(mean_margin))
    margins = model.margins(holdout.texts)
    return replace(
        model, calibration=Sigmoid.fit(margins, holdout.labels, holdout.weights)
    )


def score(
    docs: DataFrame, model: CompressionModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add or replace `score`, the raw `margin`, and `predicted` (1 if `score >= threshold`, else 0).

    `score` is the probability that the text is good. Null or empty texts have margin 0, and long
    texts are not truncated. Duplicate rows are preserved, and empty input gives an empty result.
    """
    prediction = make_text_udf(model.predict, "score double, margin double")(
        sanitize_text(text)
    )
    is_good = (F.col("score") >= threshold).cast("int")
    return with_struct_fields(docs, prediction, ["score", "margin"]).withColumn(
        "predicted", is_good
    )


def _split_text(text: bytes, max_bytes: int) -> list[bytes]:
    """Split the text into chunks of near-equal length, each at most `max_bytes`."""
    size = len(text)
    n_chunks = -(-len(text) // max_bytes)
    return [
        text[size * i // n_chunks : size * (i + 1) // n_chunks] for i in range(n_chunks)
    ]


def _train_dictionary(examples: Examples, settings: QualitySettings) -> bytes:
    chunks = [
        chunk
        for text in to_utf8_bytes(examples.texts)
        for chunk in _split_text(text, settings.part_bytes)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes, chunks, k=128, d=6, level=settings.level
        )
    except zstandard.ZstdError:
        # Training needs several samples. With too few, fall back to a raw-content dictionary.
        return b"".join(chunks)[: settings.dictionary_bytes]
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(level, compression_dict, write_dict_id=False)

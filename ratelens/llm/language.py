"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window of lower-cased UTF-8, followed
by global max pooling, a ReLU and a softmax over the languages. Each text is split into
consecutive windows, whose probabilities are averaged, weighted by letter count.

A softmax predicts some language even for a script unseen in training, so letters in unknown
scripts count towards no language's score. A letter's script is identified by its UTF-8 lead byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.batches import (
    lengths_to_offsets,
    to_struct_array,
    make_text_udf,
    to_utf8_bytes,
)
from ratelens.llm.columns import (
    sanitize_text,
    unwrap_rows,
    with_struct_fields,
    wrap_rows,
)
from ratelens.llm.examples import MAX_BYTES, Examples, sample_examples

UNDETERMINED = "und"
_RESULT_SCHEMA = "lang_pred string, score double"
_WINDOWS_PER_BATCH = 48
# UTF-8 lead bytes of each script. The omitted ones mostly start punctuation, symbols and emoji.
_SCRIPTS = [
    list(b"abcdefghijklmnopqrstuvwxyz"),
    *([byte] for byte in (*range(0xC3, 0xE2), *range(0xE3, 0xEE))),
]
_LETTER_LEAD_BYTES = [byte for script in _SCRIPTS for byte in script]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. `max_examples` and `max_bytes` limit the size of the labelled sample.

    A script is known if it makes up at least `min_script_share` of the letters in some language's
    examples.
    """

    max_examples: int = 4000
    max_bytes: int = MAX_BYTES
    window: int = 64
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 24
    steps: int = 400
    windows_per_step: int = 128
    learning_rate: float = 0.03
    min_script_share: float = 0.005
    seed: int = 42


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN classifier. Each kernel has shape (width, 256 byte values, filters).

    `foreign` lists the lead bytes of the scripts not used by any of the `languages`.
    """

    languages: list[str]
    window: int
    kernels: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    foreign: tuple[int, ...] = ()

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.dense, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each byte window."""
        pooled = [_convolve(kernel, windows).max(axis=0) for kernel in self.kernels]
        return self._softmax(np.maximum(np.hstack(pooled), 0))

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of the `parameters`."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.kernels]
        hidden = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._softmax(hidden)
        logit_grads[np.arange(len(targets)), targets] -= 1
        logit_grads /= len(targets)

        kernel_grads = []
        pooled_grads = np.hsplit(
            logit_grads @ self.dense.T * (hidden > 0), len(self.kernels)
        )
        for kernel, feature_map, pooled_grad in zip(
            self.kernels, feature_maps, pooled_grads
        ):
            # Max pooling backpropagates only to the bytes at each filter's argmax position.
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(kernel.shape[2])
            kernel_grads.append(np.zeros_like(kernel))
            for offset, grad in enumerate(kernel_grads[-1]):
                row_starts = np.take_along_axis(
                    windows, max_positions + offset, 1
                ) * np.intp(len(filters))
                grad.flat = np.bincount(
                    (row_starts + filters).ravel(), pooled_grad.ravel(), grad.size
                )
        return [*kernel_grads, hidden.T @ logit_grads, logit_grads.sum(axis=0)]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the `lang_pred` and `score` of each text."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            normalized = _normalize_texts(texts.filter(has_letter))
            shares = self._shares(normalized)
            class_ids[has_letter] = shares.argmax(axis=1)
            scores[has_letter] = shares.max(axis=1) * (
                1 - self._foreign_shares(normalized)
            )
        class_names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=class_names.take(class_ids), score=scores.round(6)
        )

    def _shares(self, texts: list[bytes]) -> np.ndarray:
        window_counts = [-(-len(text) // self.window) for text in texts]
        padded = b"".join(
            text.ljust(n * self.window, b"\0") for text, n in zip(texts, window_counts)
        )
        windows = np.frombuffer(padded, np.uint8).reshape(-1, self.window)
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        letter_counts = (
            (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80)
        ).sum(axis=1)
        weighted_probs = (
            np.vstack([self.probabilities(batch) for batch in batches])
            * letter_counts[:, None]
        )
        totals = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def _foreign_shares(self, texts: list[bytes]) -> np.ndarray:
        counts = _byte_counts(texts)
        n_letters = counts[:, _LETTER_LEAD_BYTES].sum(axis=1)
        return counts[:, list(self.foreign)].sum(axis=1) / np.maximum(n_letters, 1)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> ByteNetwork:
    """Train on a bounded sample of the rows that have a key, a label and at least one letter.

    Training is deterministic regardless of partitioning. If no rows qualify, the network has no
    languages and classifies every text as undetermined.
    """
    sample_limits = settings.max_examples, settings.max_bytes
    examples = sample_examples(docs, docs, label, *sample_limits, key, text)
    return train(examples.where(_has_letter(examples.texts)), settings)


def train(examples: Examples, settings: LanguageSettings) -> ByteNetwork:
    """Minimise the cross-entropy loss on random windows of the examples using Adam."""
    rng = np.random.default_rng(settings.seed)
    languages, targets = np.unique(examples.labels, return_inverse=True)
    texts = _normalize_texts(examples.texts)
    n_filters = settings.filters_per_width
    network = ByteNetwork(
        [str(language) for language in languages],
        settings.window,
        [
            rng.normal(0, 0.1, (w, 256, n_filters)).astype(np.float32)
            for w in settings.widths
        ],
        rng.normal(0, 0.1, (n_filters * len(settings.widths), len(languages))),
        np.zeros(len(languages)),
        _find_unknown_scripts(texts, targets, settings.min_script_share),
    )
    if len(languages) < 2:
        return network

    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
    ]
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(texts), size=settings.windows_per_step)
        windows = _sample_windows(
            [texts[i] for i in batch_indices], settings.window, rng
        )
        grads = network.gradients(windows, targets[batch_indices])
        lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for param, grad, (mean, mean_sq) in zip(network.parameters, grads, moments):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6)
            )
    return network


def identify_language(
    docs: DataFrame, network: ByteNetwork, text: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred` and its `score`, the share of the text in that language.

    Null texts and texts without letters get `und` with score 0. Texts in an unknown script get the
    network's prediction, also with score 0. Ties are broken by language name. Long texts are not
    truncated. Duplicate rows are preserved, and empty input gives an empty result.
    """
    prediction = make_text_udf(network.predict, _RESULT_SCHEMA)(sanitize_text(text))
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def filter_by_language_score(
    docs: DataFrame, network: ByteNetwork, min_score: float = 1 / 3, text: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, in which a known language scores at least `min_score`."""
    classified = identify_language(wrap_rows(docs, text=sanitize_text(text)), network)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unwrap_rows(classified.filter(is_confident), docs)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case each text and prepend a space so the first word also has a leading boundary."""
    return [b" " + text for text in to_utf8_bytes(pc.utf8_lower(texts))]


def _byte_counts(texts: list[bytes]) -> np.ndarray:
    counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    return np.array(counts, np.int64).reshape(-1, 256)


def _find_unknown_scripts(
    texts: list[bytes], targets: np.ndarray, min_share: float
) -> tuple[int, ...]:
    """Return the lead bytes of scripts with under `min_share` of the letters in every language."""
    counts = np.zeros((targets.max(initial=0) + 1, 256), np.int64)
    np.add.at(counts, targets, _byte_counts(texts))
    min_counts = np.maximum(min_share * counts[:, _LETTER_LEAD_BYTES].sum(axis=1), 1)
    rare_scripts = (
        script
        for script in _SCRIPTS
        if (counts[:, script].sum(axis=1) < min_counts).all()
    )
    return tuple(byte for script in rare_scripts for byte in script)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Compute a feature map of shape (positions, windows, filters).

    Bytes are treated as one-hot vectors, so the products reduce to lookups.
    """
    by_position = np.ascontiguousarray(windows.T, np.intp)
    n_positions = len(by_position) - len(kernel) + 1
    feature_map = kernel[0].take(by_position[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            by_position[offset : offset + n_positions], axis=0
        )
    return feature_map


def _sample_windows(
    texts: list[bytes], window_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window per text, truncating about half to mimic a text's final window."""
    lengths = np.minimum(rng.integers(4, 2 * window_size, len(texts)), window_size)
    starts = rng.integers(
        np.maximum(np.array([len(text) for text in texts]) - lengths, 0) + 1
    )
    padded = (
        text[start : start + n].ljust(window_size, b"\0")
        for text, start, n in zip(texts, starts, lengths)
    )
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, window_size)

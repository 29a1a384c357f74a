"""Encode text to token ids using a Hugging Face tokenizers file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer, models

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Pre-tokenization regex for byte-level BPE. The atomic group avoids backtracking.
_BYTE_LEVEL_SPLIT = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_MAX_FAST_PATH_WORD_BYTES = 4096


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the `TOKENIZER_DIR` directory."""
    if TOKENIZER_DIR_VARIABLE not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_VARIABLE], name)


def load_tokenizer(tokenizer_json: str, threads: int) -> Tokenizer:
    """Load a tokenizer from JSON. The library's global thread pool is sized once, on first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, (models.BPE, models.Unigram)):
        # Disable the word cache: it outlives the model, so every task would leak one.
        tokenizer.model._resize_cache(0)
    return tokenizer


@dataclass
class TextEncoder:
    """Encoder that produces the same ids as the tokenizers library, without adding special tokens.

    Plain byte-level BPE vocabularies use tiktoken, which is about five times as fast. Its runtime
    is quadratic in word length, so texts with an oversized word fall back to tokenizers.
    """

    description: str
    ranks: dict[bytes, int] | None
    added_tokens: dict[str, int]

    @staticmethod
    def open(path: str) -> TextEncoder:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(Tokenizer.from_str(tokenizer_json).to_str())
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return TextEncoder(tokenizer_json, _merge_ranks(config), added_tokens)

    @cached_property
    def general(self) -> Tokenizer:
        return load_tokenizer(self.description, threads=1)

    @cached_property
    def quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.ranks,
            special_tokens=self.added_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        is_tiktoken_compatible = self.ranks and not any(
            token in text for token in self.added_tokens
        )
        if is_tiktoken_compatible and not _has_oversized_word(text):
            return self.quick.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self.general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(256 + i): byte
        for i, byte in enumerate(sorted({*range(256)} - {*printable}))
    }
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    in_merge_order = (np.diff([vocabulary[token] for token in merged_tokens]) > 0).all()
    is_byte_level = (
        required_options.items() <= pre_tokenizer.items()
        and char_to_byte.keys() <= vocabulary.keys()
    )
    if not (is_byte_level and in_merge_order):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _has_oversized_word(text: str) -> bool:
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) <= _MAX_FAST_PATH_WORD_BYTES:
        return False
    word_starts = 1 + np.flatnonzero((data[:-1] == ord(" ")) & (data[1:] > ord(" ")))
    word_starts = word_starts[~np.isin(data[word_starts], _UNICODE_SPACE_LEAD_BYTES)]
    return (
        np.diff(word_starts, prepend=0, append=len(data)).max()
        > _MAX_FAST_PATH_WORD_BYTES
    )

"""Small synthetic test corpora with edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.literals import create_local_df

SYLLABLES = {
    "en": "th er an ing ed ou st wh ly ble".split(),
    "de": "sch ich ung keit ü ä tz pf ein ver".split(),
    "ru": "ни ов ст ка ет про ый ть жи да".split(),
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    *"row key member fingerprint label weight run ids host SCORE Shard".split(),
    "a.b",
]


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 + 34 = 46!",
    "One",
    "two  Words ",
    "  İstanbul ÉCOLE straße\u00a0\u2003 x\r\n\x0b\x0c\x1c\x85y\0z",
    "漢字かな交じり文 😀👩\u200d👩\u200d👧 e\u0301 it's <s> </s> <unk> <0x41> <|endoftext|>",
    "gap" + " " * 53 + "gap\n\n\n end" + " " * 17,
    "x" * 9000,
    prose(0, 60_000),
]
# All edge-case texts, plus duplicate text under another ID, a duplicate row, a shared ID, null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, prose(1)),
    (-5, prose(1)),
    (101, prose(2)),
    (101, prose(2)),
    (101, prose(3)),
    (None, prose(3)),
    (None, prose(4)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_input_columns_preserved(
    rows: list[dict], replaced: Iterable[str] = ()
) -> None:
    preserved_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    assert rows and all(row[name] == "mine" for row in rows for name in preserved_cols)


def generate_nearby_fingerprints(
    centre: int, n_values: int, n_bits: int, rng: random.Random
) -> list[int]:
    """Generate signed 64-bit values by flipping up to four of `centre`'s lowest `n_bits` bits."""
    flips = (rng.sample(range(n_bits), rng.randint(0, 4)) for _ in range(n_values))
    return [(centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips]


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()

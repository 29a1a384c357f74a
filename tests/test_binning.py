"""Tests for numeric feature binning on synthetic data."""

from __future__ import annotations

import re

import numpy as np

from ratelens.functions.literals import create_local_df
from ratelens.models.cells import Bins

MAX_JIT_METHOD_BYTES = 8000
BIN_EDGES = [i / 2 for i in range(31)]


def test_binning_codegen_stays_below_jit_method_size_limit(spark, capsys):
    df = spark.range(100).selectExpr("array(id / 2, id / 3, id / 5, id / 7) AS numbers")
    df.selectExpr(*Bins([BIN_EDGES] * 4, ()).codes()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_bins_are_right_inclusive_and_missing_values_use_last_bin(spark):
    values = [-np.inf, 0.0, 0.1, 7.5, 15.0, 15.1, np.inf, np.nan, None]
    df = create_local_df(spark, enumerate(values), "id int, x double").orderBy("id")
    binned_df = df.selectExpr("array(x, x) AS numbers").selectExpr(
        *Bins([BIN_EDGES, []], ()).codes()
    )
    assert binned_df.collect() == [
        (code, 0) for code in (0, 0, 1, 15, 30, 31, 31, 31, 31)
    ]

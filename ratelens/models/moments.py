"""Cross-product sums (moments) for fitting linear models, aggregated by Spark in one pass.

Only features that co-occur in a row have an entry, so the entry count grows linearly with model
size, not quadratically. Moments are additive: folds, years and feature subsets all come from the
same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.models.encoding import Encoding
from ratelens.settings import TARGET


class Objective(NamedTuple):
    """SQL expressions for a row's contribution to a quadratic loss. Defaults to squared error."""

    weight: str = "1D"
    pull: str = TARGET
    loss: str = f"double({TARGET}) * {TARGET}"


@dataclass(frozen=True)
class Moments:
    """A sparse symmetric matrix in COO format over the features, a constant 1 and the target."""

    encoding: Encoding
    i: np.ndarray
    j: np.ndarray
    total: np.ndarray

    @classmethod
    def of_half(
        cls, encoding: Encoding, i: np.ndarray, j: np.ndarray, total: np.ndarray
    ) -> Moments:
        """Build the matrix from one sum per unordered pair, mirroring off-diagonal entries."""
        off_diag = i != j
        return cls(
            encoding,
            np.r_[i, j[off_diag]],
            np.r_[j, i[off_diag]],
            np.r_[total, total[off_diag]],
        )

    @property
    def size(self) -> int:
        return self.encoding.n_inputs + 2

    @property
    def n_rows(self) -> int:
        return int(self.column(-2)[-2])

    @property
    def mean_target(self) -> float:
        return float(self.column(-2)[-1] / self.n_rows)

    def __add__(self, other: Moments) -> Moments:
        flat_indices = (
            np.r_[self.i, other.i] * np.int64(self.size) + np.r_[self.j, other.j]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        totals = np.bincount(inverse, np.r_[self.total, other.total])
        return Moments(self.encoding, *np.divmod(unique_indices, self.size), totals)

    def column(self, index: int) -> np.ndarray:
        return self._row_sums(self.j == index % self.size)

    def diagonal(self) -> np.ndarray:
        return self._row_sums(self.i == self.j)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix, excluding the target, by the feature and intercept weights."""
        return self._row_sums(np.append(weights, 0)[self.j])[:-1]

    def block(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a dense submatrix. `rows` and `columns` must be sorted in ascending order."""
        in_block = np.isin(self.i, rows) & np.isin(self.j, columns)
        indices = np.searchsorted(rows, self.i[in_block]), np.searchsorted(
            columns, self.j[in_block]
        )
        dense = np.zeros((len(rows), len(columns)))
        np.add.at(dense, indices, self.total[in_block])
        return dense

    def _row_sums(self, factors: np.ndarray) -> np.ndarray:
        return np.bincount(self.i, self.total * factors, self.size)


def compute_moments(
    encoded_df: DataFrame, encoding: Encoding, objective: Objective = Objective()
) -> Moments:
    """Compute the moments of a DataFrame with `numbers` and `slots` columns."""
    sums_table = (
        _product_sums(encoded_df, encoding, "0", objective).drop("part").toArrow()
    )
    return Moments.of_half(
        encoding, *(column.to_numpy() for column in sums_table.columns)
    )


def compute_moments_by_group(
    encoded_df: DataFrame, encoding: Encoding, group_col: str
) -> Iterator[tuple[int, Moments]]:
    """Yield each value of `group_col` with its moments, in ascending order, collecting lazily."""
    sums_df = _product_sums(encoded_df, encoding, group_col, Objective()).orderBy(
        "part"
    )
    for key, rows in groupby(sums_df.toLocalIterator(), lambda row: row[0]):
        _, *coo_columns = zip(*rows)
        yield key, Moments.of_half(encoding, *map(np.array, coo_columns))


def _product_sums(
    encoded_df: DataFrame, encoding: Encoding, group_expr: str, objective: Objective
) -> DataFrame:
    """Return the cross-product sum of each unordered feature pair as (part, i, j, total) rows.

    Rows are pre-aggregated by slot combination. Every one-hot feature is constant within such a
    group, so its cross-products follow from the count and the sums of the numeric features.
    """
    intercept = encoding.n_inputs
    target = encoding.n_inputs + 1
    values = {
        idx: f"numbers[{idx}]" for idx in range(len(encoding.features.numeric))
    } | {intercept: "1D"}
    products = {
        **{
            (i, j): f"({objective.weight}) * {values[i]} * {values[j]}"
            for i, j in combinations_with_replacement(values, 2)
        },
        **{(i, target): f"({objective.pull}) * {value}" for i, value in values.items()},
        (target, target): objective.loss,
    }
    slot_cols = [f"slot_{idx}" for idx in range(len(encoding.categories))]

    def product_col(i: int, j: int) -> str:
        return f"product_{min(i, j)}_{max(i, j)}"

    grouped_df = encoded_df.groupBy(
        F.expr(f"bigint({group_expr}) AS part"),
        *(F.expr(f"slots[{idx}] AS {name}") for idx, name in enumerate(slot_cols)),
    ).agg(
        *(
            F.expr(f"sum({value}) AS {product_col(*pair)}")
            for pair, value in products.items()
        )
    )
    entries = [
        *((i, j, product_col(i, j)) for i, j in products),
        *(
            (slot, j, product_col(intercept, j))
            for slot in slot_cols
            for j in (*values, target)
        ),
        *(
            (a, b, product_col(intercept, intercept))
            for a, b in combinations_with_replacement(slot_cols, 2)
        ),
    ]
    i, j, total = (f"array({', '.join(map(str, column))})" for column in zip(*entries))
    return (
        grouped_df.selectExpr(
            "part", f"inline(arrays_zip({i}, {j}, {total})) AS (i, j, total)"
        )
        .filter("i IS NOT NULL AND j IS NOT NULL")
        .groupBy("part", "i", "j")
        .agg(F.expr("sum(total) AS total"))
    )

"""Joint estimation of employer and city effects on the approval rate.

This is ridge regression with one coefficient per employer and per city. Both counts grow with the
data, so the coefficients stay in a DataFrame and the normal equations are solved by conjugate
gradients, with joins in place of matrix products. Employer effects are eliminated first, which
halves the number of iterations.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.lookup import SizedLookup, join_lookup
from ratelens.schemas import CITY_KEYS
from ratelens.session import get_shuffle_partitions
from ratelens.sources.scratch import checkpoint, checkpoint_and_observe

log = logging.getLogger(__name__)

MAX_LINKS_PER_SHARD = 100_000


@dataclass(frozen=True)
class Effects:
    """The fitted effects, each within `error_bound` of its exact value."""

    table: DataFrame
    n_iterations: int
    error_bound: float
    converged: bool


def fit_effects(
    filings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-4,
    max_iterations: int | None = None,
) -> Effects:
    """Fit mean + employer effect + city effect by least squares with an L2 `penalty`.

    The normal equations are diagonally dominant by `penalty`, so each effect's error is at most
    the largest absolute residual divided by `penalty`. Iteration stops once that bound is within
    `tolerance`.
    """
    cells, metrics = checkpoint_and_observe(
        filings.groupBy("employer", *CITY_KEYS).agg(
            F.expr("count(*) AS n"), F.expr("sum(approval_rate) AS total")
        ),
        mean=F.expr("sum(total) / sum(n)"),
    )
    cells = cells.withColumn(
        "excess", F.col("total") - F.col("n") * F.lit(metrics["mean"])
    )
    employers = _build_nodes(cells, ("employer",), penalty)
    cities = _build_nodes(cells, CITY_KEYS, penalty)
    edges = checkpoint(
        cells.transform(_with_endpoint, employers, ("employer",), CITY_KEYS, "employer")
        .transform(_with_endpoint, cities, CITY_KEYS, ("employer",), "city")
        .selectExpr(
            "employer_id",
            "employer_shard",
            "employer_shards",
            "city_id",
            "city_shard",
            "double(n) AS n",
            "n / employer_diagonal AS share",
        )
    )
    graph = _Graph(edges)
    try:
        employer_means = employers.table.selectExpr(
            "id", "shards", "excess / diagonal AS value"
        )
        solution, n_iterations, error_bound = _solve(
            graph,
            cities.table,
            graph.to_cities(employer_means),
            penalty,
            tolerance,
            max_iterations,
        )
        city_effects = solution.selectExpr("id", "shards", "effect AS value")
        city_contributions = graph.to_employers(city_effects).select("id", "value")
        effects = checkpoint(
            employers.table.join(city_contributions, "id")
            .selectExpr(
                "'employer' AS kind",
                "string(NULL) AS state",
                "employer AS name",
                "n_filings",
                "excess / diagonal - value AS effect",
            )
            .union(
                cities.table.join(solution.select("id", "effect"), "id").selectExpr(
                    "'city'", *CITY_KEYS, "n_filings", "effect"
                )
            )
        )
    finally:
        graph.release()

    converged = error_bound <= tolerance
    log.log(
        logging.INFO if converged else logging.WARNING,
        "effects %s after %d iterations; each is within %.2g of its exact value",
        "converged" if converged else "did not converge",
        n_iterations,
        error_bound,
    )
    return Effects(effects, n_iterations, error_bound, converged)


def _build_nodes(
    cells: DataFrame, keys: tuple[str, ...], penalty: float
) -> SizedLookup:
    """Build employer or city nodes with integer IDs, sharding high-degree nodes to limit skew."""
    nodes = cells.groupBy(*keys).agg(
        F.expr("sum(n) AS n_filings"),
        (F.sum("n") + float(penalty)).alias("diagonal"),
        F.expr("sum(excess) AS excess"),
        F.expr("count(*) AS n_links"),
        F.expr(f"int(ceil(count(*) / {MAX_LINKS_PER_SHARD})) AS shards"),
    )
    return SizedLookup.of(nodes.withColumn("id", F.monotonically_increasing_id()))


def _with_endpoint(
    cells: DataFrame,
    nodes: SizedLookup,
    keys: tuple[str, ...],
    other: tuple[str, ...],
    end: str,
) -> DataFrame:
    """Join each edge to the node at one endpoint and assign it to one of that node's shards."""
    node_columns = (
        f"{name} AS {end}_{name}" for name in ("id", "shards", "diagonal", "n_links")
    )
    joined = join_lookup(
        cells, nodes.part(*keys, *node_columns), keys, group_size=f"{end}_n_links"
    )
    shard = F.expr(f"int(pmod(xxhash64({', '.join(other)}), {end}_shards))")
    return joined.withColumn(f"{end}_shard", shard)


class _Graph:
    """Bipartite employer-city graph.

    Edges are partitioned and cached once per endpoint, so iterations shuffle only node values.
    """

    def __init__(self, edges: DataFrame) -> None:
        n_partitions = get_shuffle_partitions(edges.sparkSession)
        self._by_city, self._by_employer = (
            edges.selectExpr(*columns)
            .repartition(n_partitions, "id", "shard")
            .sortWithinPartitions("id", "shard")
            .persist()
            for columns in (
                (
                    "city_id AS id",
                    "city_shard AS shard",
                    "employer_id",
                    "employer_shards",
                    "share",
                ),
                ("employer_id AS id", "employer_shard AS shard", "city_id", "n"),
            )
        )

    def to_employers(self, city_values: DataFrame) -> DataFrame:
        """Compute each employer's penalised mean of city `value`, weighted by filing count."""
        return (
            self._along(self._by_city, city_values)
            .groupBy(F.expr("employer_id AS id"), F.expr("employer_shards AS shards"))
            .agg(F.expr("sum(share * value) AS value"))
        )

    def to_cities(self, employer_values: DataFrame) -> DataFrame:
        """Return one unaggregated city message per edge: employer `value` times filing count."""
        joined = self._along(self._by_employer, employer_values)
        return joined.selectExpr("city_id AS id", "n * value AS explained")

    def release(self) -> None:
        self._by_city.unpersist()
        self._by_employer.unpersist()

    @staticmethod
    def _along(edges: DataFrame, values: DataFrame) -> DataFrame:
        replicated = values.selectExpr(
            "id", "value", "explode(sequence(0, shards - 1)) AS shard"
        )
        return edges.join(replicated.hint("merge"), ["id", "shard"])


def _aggregate_messages(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the sum of `explained` to each city's row of `state`, in a single shuffle."""
    state_aggs = (
        F.expr(f"max({name}) AS {name}") for name in state.columns if name != "id"
    )
    combined = state.unionByName(messages, allowMissingColumns=True)
    return combined.groupBy("id").agg(
        *state_aggs, F.expr("sum(explained) AS explained")
    )


def _solve(
    graph: _Graph,
    cities: DataFrame,
    initial_messages: DataFrame,
    penalty: float,
    tolerance: float,
    max_iterations: int | None,
) -> tuple[DataFrame, int, float]:
    """Solve for the city effects with preconditioned conjugate gradients.

    Uses the Chronopoulos and Gear (1989) recurrence, so all inner products of an iteration can be
    collected as observed metrics during a single checkpoint. The `image` column is the system
    matrix applied to `direction`.
    """
    initial_state = _aggregate_messages(
        cities.select("id", "shards", "diagonal", "excess"), initial_messages
    )
    static_columns = ("id", "shards", "diagonal")
    zero_columns = (f"0D AS {name}" for name in ("effect", "direction", "image"))
    state = checkpoint(
        initial_state.selectExpr(
            *static_columns, "excess - explained AS residual", *zero_columns
        )
    )
    prev_sq_norm = alpha = None
    for iteration in count():
        preconditioned = state.selectExpr(
            "id", "shards", "residual / diagonal AS value"
        )
        state, metrics = checkpoint_and_observe(
            _aggregate_messages(
                state, graph.to_cities(graph.to_employers(preconditioned))
            ),
            size=F.expr("sum(residual * residual / diagonal)"),
            curvature=F.expr("sum((residual - explained) * residual / diagonal)"),
            worst=F.expr("coalesce(max(abs(residual)), 0D)"),
        )
        error_bound = metrics["worst"] / penalty
        if not error_bound > tolerance or iteration == max_iterations:
            return state, iteration, error_bound

        sq_norm = metrics["size"]
        curvature = metrics["curvature"]
        beta = sq_norm / prev_sq_norm if iteration else 0.0
        alpha = sq_norm / (curvature - (beta * sq_norm / alpha if iteration else 0.0))
        prev_sq_norm = sq_norm
        direction_expr = f"(residual / diagonal + {beta}D * direction)"
        image_expr = f"(residual - explained + {beta}D * image)"
        state = state.selectExpr(
            *static_columns,
            f"effect + {alpha}D * {direction_expr} AS effect",
            f"residual - {alpha}D * {image_expr} AS residual",
            f"{direction_expr} AS direction",
            f"{image_expr} AS image",
        )

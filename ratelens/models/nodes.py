"""NumPy routines that Spark tasks run on one tree and one block of cells (weighted, binned rows).

A tree is an array of nodes. A row goes to the right child, `child + 1`, if its bin code in `column`
is between `low` and `high`, and otherwise to the left child, `child`. A leaf is its own child.
Histograms hold integers, so Spark can merge them in any order and still get the same tree.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_DTYPE = np.dtype([(name, "i4") for name in ("column", "low", "high", "input")])
NODE_DTYPE = np.dtype(
    [
        *BIN_DTYPE.descr,
        ("child", "i4"),
        ("depth", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
HISTOGRAM_DTYPE = np.dtype([(name, "i8") for name in ("key", "weight", "total")])

# Without a minimum gain, a node whose targets are all equal is split on floating-point noise.
_MIN_GAIN = 1e-13
_CELLS_PER_CHUNK = 16_384
_MAX_DENSE_SUMS = 2**21
_MAX_CACHED_SPLITS = 1_024
_MAX_BITSET_NODES = 200
_MIN_CELLS_PER_CALL = 100_000


def root(value: float) -> np.ndarray:
    """Create a tree with a single leaf."""
    return np.array([(0, -1, -1, 0, 0, 0, value, 0.0)], NODE_DTYPE)


def leaf_indices(tree: np.ndarray) -> np.ndarray:
    """Return the indices of the tree's leaves."""
    return np.flatnonzero(tree["child"] == np.arange(len(tree)))


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid. Bounds checks would cost as much as the lookup."""
    return values.take(indices, axis=-1, mode="wrap")


def downcast_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Downcast weights in parts for `np.concatenate`. Cells are sorted by size, so most fit a byte."""
    n_small = np.append(weights > 255, True).argmax()
    parts = np.split(weights, [n_small])
    return [part.astype(np.min_scalar_type(part.max(initial=0))) for part in parts]


def traverse_tree(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the leaf index of each cell. `codes` is unsigned, with shape (n_columns, n_cells)."""
    return make_cached_traversal(codes)(tree)


def make_cached_traversal(codes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a cached version of `traverse_tree` for running many trees on the same cells.

    Trees tend to repeat the same few splits, so each split's result is cached as a bitset over the
    cells. Levels with few nodes are traversed using bitsets, and only wider ones cell by cell.
    """
    n_cells = codes.shape[1]
    max_nodes = _MAX_BITSET_NODES * n_cells / (n_cells + _MIN_CELLS_PER_CALL)

    @lru_cache(_MAX_CACHED_SPLITS)
    def evaluate_split(column: int, low: int, high: int) -> np.ndarray:
        return np.packbits(codes[column] - low <= high - low)

    def traverse(tree: np.ndarray) -> np.ndarray:
        bitsets = {0: np.full(-(-n_cells // 8), 255, np.uint8)}
        path = np.zeros(n_cells, np.uint16)
        path_to_node = np.zeros(1, np.intp)
        is_split = tree["child"] != np.arange(len(tree))
        n_levels = tree["depth"].max()
        for _ in range(min(n_levels, 8 * path.itemsize)):
            parents = [node for node in bitsets if is_split[node]]
            if len(parents) > max_nodes:
                break
            goes_right = np.zeros_like(bitsets[parents[0]])
            for node, (column, low, high, _, child, *_) in zip(
                parents, tree[parents].tolist()
            ):
                bitsets[child] = bitsets.pop(node)
                bitsets[child + 1] = bitsets[child] & evaluate_split(column, low, high)
                bitsets[child] ^= bitsets[child + 1]
                goes_right |= bitsets[child + 1]
            path += path
            path += np.unpackbits(goes_right, count=n_cells)
            left = tree["child"].take(path_to_node).astype(np.intp)
            path_to_node = np.column_stack(
                [left, left + is_split[path_to_node]]
            ).ravel()
            n_levels -= 1
        return _traverse_levels(
            tree, codes, take_unchecked(path_to_node, path), n_levels
        )

    return traverse


def _traverse_levels(
    tree: np.ndarray, codes: np.ndarray, node_ids: np.ndarray, n_levels: int
) -> np.ndarray:
    """Advance each cell `n_levels` down from its current node, updating `node_ids` in place."""
    flat_codes = codes.ravel()
    offset = tree["column"].astype(np.intp) * len(node_ids)
    child = tree["child"].astype(np.intp)
    low = tree["low"].astype(codes.dtype)
    span = (tree["high"] - tree["low"]).astype(codes.dtype)
    for chunk in _chunk_slices(len(node_ids)) if n_levels else ():
        cell_idx = np.arange(chunk.start, chunk.stop)
        node = node_ids[chunk]
        for _ in range(n_levels):
            code = take_unchecked(flat_codes, take_unchecked(offset, node) + cell_idx)
            node = take_unchecked(child, node) + (
                code - take_unchecked(low, node) <= take_unchecked(span, node)
            )
        node_ids[chunk] = node
    return node_ids


def predict(trees: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Return the sum of the trees' leaf values for each cell."""
    total = np.zeros(codes.shape[1])
    traverse = make_cached_traversal(codes)
    for tree in trees:
        total += take_unchecked(tree["value"], traverse(tree))
    return total


def bundle_columns(
    codes: np.ndarray, bins: np.ndarray, max_width: int
) -> tuple[np.ndarray, ...]:
    """Bundle columns with at most `max_width` distinct code combinations, to aggregate them as one.

    Returns the bundled columns, each bundle's offset among all combinations, and two parallel
    arrays that map each combination to its bins.
    """
    bundles = []
    for column, bin_offset in zip(codes, _runs(bins["column"])[0], strict=True):
        width, candidates = int(column.max()) + 1, []
        empty_bundle = (np.zeros(len(column), np.intp), np.zeros((1, 0), np.intp))
        for idx, (bundle_codes, member_bins) in enumerate([*bundles, empty_bundle]):
            pairs, inverse = np.unique(
                bundle_codes * width + column, return_inverse=True
            )
            if len(pairs) <= max_width or idx == len(bundles):
                merged_bins = np.column_stack(
                    [member_bins[pairs // width], bin_offset + pairs % width]
                )
                candidates.append(
                    (len(merged_bins) / len(member_bins), idx, (inverse, merged_bins))
                )
        _, idx, best_bundle = min(candidates)
        bundles[idx : idx + 1] = [best_bundle]
    columns, member_bins = zip(*bundles, strict=True)
    widths = [len(bin_map) for bin_map in member_bins]
    n_bins = np.repeat([bin_map.shape[1] for bin_map in member_bins], widths)
    return (
        np.array(columns, np.min_scalar_type(max(widths))),
        np.cumsum([0, *widths]),
        np.repeat(np.arange(sum(widths)), n_bins),
        np.concatenate([bin_map.ravel() for bin_map in member_bins]),
    )


def build_histograms(
    tree: np.ndarray,
    node_ids: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    bins: np.ndarray,
    bundles: tuple[np.ndarray, ...] = (),
) -> np.ndarray:
    """Compute the total weight and rounded weighted target sum of each non-empty (leaf, bin) pair.

    Passing the output of `bundle_columns` as `bundles` reduces the number of passes over the cells.
    """
    leaves = leaf_indices(tree)
    leaves = leaves[leaves >= node_ids.min(initial=len(tree))]
    bin_offsets, _ = _runs(bins["column"])
    if len(leaves) * len(bins) > _MAX_DENSE_SUMS:
        stats = _pack_complex_stats(weights, targets)
        parts = []
        for column, bin_offset in zip(codes, bin_offsets, strict=True):
            keys, indices = np.unique(
                node_ids * len(bins) + bin_offset + column, return_inverse=True
            )
            sums = np.zeros(len(keys), complex)
            np.add.at(sums, indices, stats)
            parts.append(_to_histogram(keys, sums)[sums.real > 0])
        return add(*parts)

    def aggregate_by_leaf(columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        leaf_offsets = np.searchsorted(leaves, np.arange(len(tree))) * offsets[-1]
        leaf_sums = np.zeros(len(leaves) * offsets[-1], complex)
        for chunk in _chunk_slices(len(node_ids)):
            indices = take_unchecked(leaf_offsets, node_ids[chunk])
            stats = _pack_complex_stats(weights[chunk], targets[chunk])
            for column, offset in zip(columns[:, chunk], offsets[:-1], strict=True):
                np.add.at(leaf_sums[offset:], indices + column, stats)
        return leaf_sums

    if bundles:
        columns, offsets, combination_idx, bin_idx = bundles
        bundle_sums = aggregate_by_leaf(columns, offsets).reshape(
            len(leaves), offsets[-1]
        )
        sums = np.zeros(len(leaves) * len(bins), complex)
        indices = np.add.outer(np.arange(len(leaves)) * len(bins), bin_idx)
        np.add.at(
            sums, indices.ravel(), take_unchecked(bundle_sums, combination_idx).ravel()
        )
    else:
        sums = aggregate_by_leaf(codes, np.append(bin_offsets, len(bins)))
    nonempty = np.flatnonzero(sums.real > 0)
    key_offsets = (leaves - np.arange(len(leaves))) * len(bins)
    return _to_histogram(
        nonempty + take_unchecked(key_offsets, nonempty // len(bins)),
        take_unchecked(sums, nonempty),
    )


def _pack_complex_stats(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Pack weights and weighted targets into complex numbers so both are summed in one pass."""
    stats = np.empty(len(weights), complex)
    stats.real = weights
    np.multiply(stats.real, targets, out=stats.imag)
    return stats


def _to_histogram(keys: np.ndarray, stats: np.ndarray) -> np.ndarray:
    histogram = np.empty(len(keys), HISTOGRAM_DTYPE)
    histogram["key"], histogram["weight"], histogram["total"] = (
        keys,
        stats.real,
        np.rint(stats.imag),
    )
    return histogram


def _chunk_slices(n_cells: int) -> list[slice]:
    starts = range(0, n_cells, _CELLS_PER_CHUNK)
    return [slice(start, min(start + _CELLS_PER_CHUNK, n_cells)) for start in starts]


def add(*parts: np.ndarray) -> np.ndarray:
    """Merge histograms by summing entries with the same key. The result is sorted by key."""
    keys = np.concatenate([part["key"] for part in parts])
    order = keys.argsort(kind="stable")
    starts, _ = _runs(keys[order])
    merged = np.empty(len(starts), HISTOGRAM_DTYPE)
    merged["key"] = keys[order[starts]]
    for name in ("weight", "total"):
        merged[name] = np.add.reduceat(
            np.concatenate([part[name] for part in parts])[order], starts
        )
    return merged


def split_leaves(
    tree: np.ndarray,
    histograms: np.ndarray,
    bins: np.ndarray,
    target_scale: float,
    step: float = 1.0,
    min_leaf_rows: int = 1,
    eligible: np.ndarray | None = None,
) -> np.ndarray:
    """Apply the split that most reduces the squared error to each leaf.

    Histogram totals are in units of `target_scale`. Existing and new leaves get `step` times their
    mean target as their value. `eligible` is a (node, feature) mask of the allowed splits.
    """
    if not len(histograms):
        return tree
    node, bin_idx = np.divmod(histograms["key"], len(bins))
    splits = bins.take(bin_idx)
    starts, sizes = _runs(node * len(bins) + splits["column"])

    def sum_left_right(stat: np.ndarray) -> np.ndarray:
        cumulative = stat.cumsum()
        cumulative -= np.repeat(cumulative[starts] - stat[starts], sizes)
        right = np.where(splits["low"] == 0, cumulative, stat)
        return np.array(
            [np.repeat(np.add.reduceat(stat, starts), sizes) - right, right], float
        )

    weight = sum_left_right(histograms["weight"])
    total = sum_left_right(histograms["total"]) * target_scale
    mean = total / np.maximum(weight, 1)
    node_weight = weight.sum(axis=0)
    gain = weight[0] * weight[1] / node_weight * (mean[0] - mean[1]) ** 2
    is_valid = (weight.min(axis=0) >= min_leaf_rows) & (splits["input"] >= 0)
    if eligible is not None:
        is_valid &= eligible[node, splits["input"]]
    gain *= is_valid & (gain > _MIN_GAIN * node_weight)

    node_starts, node_sizes = _runs(node)
    max_gain = np.repeat(np.maximum.reduceat(gain, node_starts), node_sizes)
    best = np.flatnonzero((gain > 0) & (gain == max_gain))
    best = best[_runs(node[best])[0]]
    parents = node[best]

    children = np.repeat(root(0.0), 2 * len(best))
    children["child"] = len(tree) + np.arange(len(children))
    children["depth"] = np.repeat(tree["depth"][parents] + 1, 2)
    children["value"] = step * mean[:, best].T.ravel()
    new_tree = np.concatenate([tree, children])
    new_tree["value"][node[node_starts]] = (
        step * total[:, node_starts].sum(axis=0) / node_weight[node_starts]
    )
    new_tree["child"][parents], new_tree["gain"][parents] = (
        children["child"][::2],
        gain[best],
    )
    for name in BIN_DTYPE.names:
        new_tree[name][parents] = splits[name][best]
    return new_tree


def plan_next_level(
    tree: np.ndarray, histograms: np.ndarray, bins: np.ndarray, max_cached_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the nodes to aggregate next, and the parent histograms to cache.

    `tree` has just been split using `histograms`, and only its new leaves can be split further.
    Parents are cached in descending weight order, up to `max_cached_entries` entries. The
    higher-weight child of each cached parent is left to `derive_sibling_histograms`.
    """
    node, bin_idx = np.divmod(histograms["key"], len(bins))
    split_entries = np.flatnonzero(
        take_unchecked(bins["column"], bin_idx) == take_unchecked(tree["column"], node)
    )
    split = take_unchecked(tree, node[split_entries])
    code = take_unchecked(bins["high"], bin_idx[split_entries])
    child = split["child"] + ((split["low"] <= code) & (code <= split["high"]))
    weight = np.bincount(child, histograms["weight"][split_entries], len(tree))

    n_entries = np.bincount(node, minlength=len(tree))
    parents = np.setdiff1d(
        np.flatnonzero(n_entries), leaf_indices(tree), assume_unique=True
    )
    left = tree["child"][parents]
    order = np.argsort(-weight[left] - weight[left + 1], kind="stable")
    cached_idx = order[n_entries[parents[order]].cumsum() <= max_cached_entries]
    should_aggregate, is_cached = np.zeros((2, len(tree)), bool)
    should_aggregate[left] = should_aggregate[left + 1] = is_cached[
        parents[cached_idx]
    ] = True
    should_aggregate[(left + (weight[left + 1] > weight[left]))[cached_idx]] = False
    return should_aggregate, histograms.compress(take_unchecked(is_cached, node))


def derive_sibling_histograms(
    tree: np.ndarray,
    is_aggregated: np.ndarray,
    histograms: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    """Replace each parent's histogram with its missing child's by subtracting the sibling's."""
    node = histograms["key"] // len(bins)
    left = take_unchecked(tree["child"], node)
    parent_entries = np.flatnonzero(left != node)
    if not len(parent_entries):
        return histograms
    left = left[parent_entries]
    missing_child = left + is_aggregated[left]
    sibling = left + ~is_aggregated[left]
    node_offset = np.zeros(len(tree), np.int64)
    node_offset[sibling] = missing_child - sibling
    sibling_entries = np.flatnonzero(take_unchecked(node_offset, node))

    rekeyed = histograms.copy()
    to_subtract = take_unchecked(histograms, sibling_entries)
    rekeyed["key"][parent_entries] += (missing_child - node[parent_entries]) * len(bins)
    to_subtract["key"] += node_offset[node[sibling_entries]] * len(bins)
    for name in ("weight", "total"):
        to_subtract[name] *= -1
    merged = add(rekeyed, to_subtract)
    return merged.compress(merged["weight"] > 0)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(keys))

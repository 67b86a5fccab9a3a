"""Meet-in-the-middle Hamming distance search over 64-bit fingerprints.

Two fingerprints are within a given distance if and only if some variant is within half that
distance of both. Each fingerprint is expanded to that Hamming ball, and equal variants are matched.

The shuffle key is a variant's low-order bits, called its *cell*. One row represents all of a
fingerprint's variants in a cell, and the receiving task enumerates them. Oversized cells, such as
those around a large cluster of near duplicates, are split on additional bits until they fit.
"""

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.llm.batches import run_start_mask
from storetide.session import materialize, get_task_count

FINGERPRINT_BITS = 64
MAX_VARIANTS_PER_CELL = 1 << 21
SPLIT_BITS = 8


def _hamming_ball_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` bits in the range ``[low, high)``."""
    bits = [1 << bit for bit in range(low, high)]
    bit_combinations = (
        itertools.combinations(bits, n_flips) for n_flips in range(radius + 1)
    )
    return np.fromiter(map(sum, itertools.chain(*bit_combinations)), np.uint64).view(
        np.int64
    )


def _bit_range_mask(low: int, high: int) -> int:
    return int(np.uint64((1 << high) - (1 << low)).view(np.int64))


def _prefix_distance(depth: int) -> Column:
    return F.bit_count(
        F.col("fingerprint")
        .bitwiseAND(_bit_range_mask(0, depth))
        .bitwiseXOR(F.col("cell"))
    )


def _split_cells(df: DataFrame, depth: int, new_depth: int, radius: int) -> DataFrame:
    """Extend the cell key to ``new_depth`` bits, exploding each row into its variants' subcells."""
    ball_masks = [
        _hamming_ball_masks(depth, new_depth, radius - distance).tolist()
        for distance in range(radius + 1)
    ]
    flip_mask = F.explode(
        F.from_json(F.lit(str(ball_masks)), "array<array<long>>")[
            _prefix_distance(depth)
        ]
    )
    new_bits = (
        F.col("fingerprint")
        .bitwiseAND(_bit_range_mask(depth, new_depth))
        .bitwiseXOR(F.col("flips"))
    )
    exploded = df.select("*", flip_mask.alias("flips"))
    return exploded.select(
        "fingerprint", F.col("cell").bitwiseOR(new_bits).alias("cell")
    )


def _find_oversized_cells(
    df: DataFrame, depth: int, radius: int, max_variants: int
) -> DataFrame:
    ball_sizes = F.lit(
        [
            len(_hamming_ball_masks(depth, FINGERPRINT_BITS, radius - distance))
            for distance in range(radius + 1)
        ]
    )
    cell_sizes = df.groupBy("cell").agg(
        F.sum(ball_sizes[_prefix_distance(depth)]).alias("variants")
    )
    return cell_sizes.filter(F.col("variants") > max_variants).select("cell")


def _find_colliding_pairs(
    variants: np.ndarray, source_ids: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Return distinct pairs linking the fingerprints that share a variant to the one nearest it.

    A fingerprint within range of any other through that variant is also within range of the
    nearest, so these pairs give the same connected components as emitting all pairs.
    """
    order = np.argsort(variants)
    is_run_start = run_start_mask(variants[order])
    collision_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    variants = variants[collision_indices]
    source_ids = source_ids[collision_indices].astype(np.int64)
    distances = np.bitwise_count(
        (variants ^ fingerprints[source_ids]).view(np.uint64)
    ).astype(np.int64)
    run_starts = np.flatnonzero(run_start_mask(variants))
    nearest_ids = (
        np.minimum.reduceat(distances << 32 | source_ids, run_starts) & 0xFFFFFFFF
    )
    target_ids = np.repeat(nearest_ids, np.diff(run_starts, append=len(source_ids)))
    pairs = np.unique(
        (np.minimum(target_ids, source_ids) << 32 | np.maximum(target_ids, source_ids))[
            target_ids != source_ids
        ]
    )
    return fingerprints[np.stack([pairs >> 32, pairs & 0xFFFFFFFF])]


def _find_pairs_per_cell(df: DataFrame, depth: int, radius: int) -> DataFrame:
    """Return the colliding pairs ``a`` < ``b`` within each cell."""
    ball_masks = [
        _hamming_ball_masks(depth, FINGERPRINT_BITS, radius - n)
        for n in range(radius + 1)
    ]
    prefix_mask = _bit_range_mask(0, depth)

    def find_collisions(cell: pa.Table) -> pa.Table:
        fingerprints = np.sort(cell["fingerprint"].to_numpy())
        prefix_flips = fingerprints & prefix_mask ^ cell["cell"][0].as_py()
        prefix_distances = np.bitwise_count(prefix_flips.view(np.uint64))
        variants, source_ids = [], []
        for distance, masks in enumerate(ball_masks):
            indices = np.flatnonzero(prefix_distances == distance).astype(np.int32)
            variants.append(
                np.bitwise_xor.outer(
                    (fingerprints ^ prefix_flips)[indices], masks
                ).ravel()
            )
            source_ids.append(np.repeat(indices, len(masks)))
        a, b = _find_colliding_pairs(
            np.concatenate(variants), np.concatenate(source_ids), fingerprints
        )
        return pa.table({"a": a, "b": b})

    # The rows are small but expensive to process, so stop Spark coalescing partitions by size.
    repartitioned = df.repartition(get_task_count(df.sparkSession), "cell")
    return repartitioned.groupBy("cell").applyInArrow(find_collisions, "a long, b long")


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    cell_variants: int = MAX_VARIANTS_PER_CELL,
) -> DataFrame:
    """Return enough distinct pairs ``a`` < ``b`` within ``max_distance`` to preserve connectivity.

    The input must be materialized, with a unique, non-null ``fingerprint`` column. A task holds at
    most ``cell_variants`` variants at a time; this limit does not affect the connected components.
    """
    radius = math.ceil(max_distance / 2)
    ball_size = len(_hamming_ball_masks(0, FINGERPRINT_BITS, radius))
    # A cell keyed on all 64 bits is a single variant, shared by at most ball_size fingerprints.
    max_variants = max(cell_variants, ball_size)
    n_cells = 2 * max(
        fingerprints.count() * ball_size / max_variants,
        get_task_count(fingerprints.sparkSession),
    )
    initial_depth = min(math.ceil(math.log2(n_cells)), FINGERPRINT_BITS)

    pending_df = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("cell"))
    pair_dfs = []
    for prev_depth, depth in itertools.pairwise(
        [0, *range(initial_depth, FINGERPRINT_BITS, SPLIT_BITS), FINGERPRINT_BITS]
    ):
        pending_df = _split_cells(pending_df, prev_depth, depth, radius)
        oversized_cells = materialize(
            _find_oversized_cells(pending_df, depth, radius, max_variants)
        )
        pair_dfs.append(
            _find_pairs_per_cell(
                pending_df.join(oversized_cells, "cell", "left_anti"), depth, radius
            )
        )
        if oversized_cells.isEmpty():
            break
        pending_df = materialize(pending_df.join(oversized_cells, "cell", "left_semi"))
    candidate_pairs = functools.reduce(DataFrame.union, pair_dfs).distinct()
    return candidate_pairs.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )

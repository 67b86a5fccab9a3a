"""Detect devices that repeatedly arrive and leave together, such as a couple or a phone and watch.

Two devices *co-visit* on an *occasion* (a store and day) if both their arrivals and their
departures are within a tolerance. Enough co-visits create an edge between them, and each connected
component is a group.

Stays are bucketed into an arrival-by-departure grid whose cells are as wide as the tolerance, and
are compared only within the same or adjacent cells. That is cheap unless a cell is *dense*, for
example because of a passing train or a sensor with a stuck clock. Stays in dense cells are
therefore never self-joined directly; see :func:`_build_dense_cell_edges`.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.addresses import is_device_mac
from storetide.functions.columns import ordered_pair
from storetide.functions.times import epoch_seconds
from storetide.operators.graphs import connected_components
from storetide.operators.skew import join_aggregate, salted_join
from storetide.session import materialize

STORE_DAY_KEY = ["store", "dt"]
CELL_KEY = [*STORE_DAY_KEY, "arrival_cell", "departure_cell"]
PAIR_KEY = ["mac", "other_mac"]
NEIGHBOUR_OFFSETS = list(itertools.product((-1, 0, 1), repeat=2))
# In a self-join, the forward offsets alone cover each pair of cells once.
FORWARD_OFFSETS = [offset for offset in NEIGHBOUR_OFFSETS if offset >= (0, 0)]


@dataclass(frozen=True)
class CompanionRule:
    """Thresholds for companion detection. ``crowd`` affects only performance, never the result."""

    seconds: int = 60
    occasions: int = 3
    crowd: int = 128


def _build_grid_stays(visits: DataFrame, rule: CompanionRule) -> DataFrame:
    """Bucket stays into grid cells, keeping only devices with enough visits to form an edge.

    A device's departures within one cell are collapsed to a range. The range is no wider than the
    tolerance, so comparing against its endpoints is sufficient.
    """
    cell_width = rule.seconds + 1
    timed_visits = visits.filter(is_device_mac()).select(
        "mac",
        *STORE_DAY_KEY,
        epoch_seconds("first_seen").alias("arrival"),
        epoch_seconds("last_seen").alias("departure"),
    )
    timed_visits = timed_visits.dropna(subset=["arrival", "departure"])
    frequent_devices = (
        timed_visits.groupBy("mac").count().filter(F.col("count") >= rule.occasions)
    )
    cells = {
        f"{time}_cell": F.floor(F.col(time) / cell_width)
        for time in ("arrival", "departure")
    }
    ranges = (
        timed_visits.withColumns(cells)
        .groupBy(*CELL_KEY, "mac", "arrival")
        .agg(
            F.min("departure").alias("left_from"),
            F.max("departure").alias("left_until"),
        )
    )
    return join_aggregate(ranges, frequent_devices, ["mac"], "left_semi")


def _prefix_other_columns(stays: DataFrame, join_keys: list[str]) -> DataFrame:
    return stays.toDF(
        *(name if name in join_keys else f"other_{name}" for name in stays.columns)
    )


def _explode_neighbour_cells(
    stays: DataFrame, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Replicate each stay once per offset, shifting its cell coordinates by that offset."""
    offset_col = F.col("step")
    shifted_cells = {
        name: F.col(name) + offset_col[axis] for axis, name in enumerate(CELL_KEY[-2:])
    }
    exploded = stays.withColumn(
        "step", F.explode(F.lit([list(offset) for offset in offsets]))
    )
    return exploded.withColumns(shifted_cells).drop("step")


def _is_co_visit(rule: CompanionRule) -> Column:
    return (
        (F.abs(F.col("arrival") - F.col("other_arrival")) <= rule.seconds)
        & (F.col("left_from") - F.col("other_left_until") <= rule.seconds)
        & (F.col("other_left_from") - F.col("left_until") <= rule.seconds)
        & (F.col("mac") != F.col("other_mac"))
    )


def _filter_co_visits(candidate_pairs: DataFrame, rule: CompanionRule) -> DataFrame:
    return candidate_pairs.filter(_is_co_visit(rule)).select(
        *ordered_pair(*PAIR_KEY), *STORE_DAY_KEY
    )


def _build_edges(co_visits: DataFrame, rule: CompanionRule) -> DataFrame:
    pair_counts = co_visits.groupBy(PAIR_KEY).agg(
        F.count_distinct(*STORE_DAY_KEY).alias("occasions")
    )
    return pair_counts.filter(F.col("occasions") >= rule.occasions).select(PAIR_KEY)


def _find_co_visits_for_pairs(
    pairs: DataFrame, stays: DataFrame, rule: CompanionRule
) -> DataFrame:
    """Find co-visits for the given device pairs, joining on device instead of cell."""
    pair_stays = salted_join(pairs, stays, ["mac"])
    return _filter_co_visits(
        pair_stays.join(
            _prefix_other_columns(stays, STORE_DAY_KEY), [*STORE_DAY_KEY, "other_mac"]
        ),
        rule,
    )


def _link_identical_devices(
    stays: DataFrame, *signature_cols: Column | str
) -> DataFrame:
    """Link each device to the lowest MAC with the same signature values, excluding self-loops."""
    distinct_values = stays.select(
        "mac", F.struct(*signature_cols).alias("mark")
    ).distinct()
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "mark")) for seed in range(2))
    signatures = distinct_values.groupBy("mac").agg(F.array(*hashes).alias("signature"))
    min_macs = signatures.groupBy("signature").agg(F.min("mac").alias("other_mac"))
    pairs = join_aggregate(signatures, min_macs, ["signature"]).select(PAIR_KEY)
    return pairs.filter(F.col("mac") != F.col("other_mac"))


def _build_same_cell_edges(stays: DataFrame, rule: CompanionRule) -> DataFrame:
    """Build edges that need no pairwise comparison, since all stays in a cell are co-visits.

    Devices are linked if they share all their cells, on this grid or one shifted by half a cell.
    A device is also linked to a cell's lowest MAC if they are paired this way on enough occasions.
    """
    cell_width = rule.seconds + 1
    shifted_cells = (
        F.floor(F.col(time) / cell_width + 0.5) for time in ("arrival", "left_from")
    )
    min_macs = stays.groupBy(CELL_KEY).agg(F.min("mac").alias("other_mac"))
    min_mac_pairs = join_aggregate(stays, min_macs, CELL_KEY).filter(
        F.col("mac") != F.col("other_mac")
    )
    signature_edges = _link_identical_devices(stays, *CELL_KEY).union(
        _link_identical_devices(stays, *STORE_DAY_KEY, *shifted_cells)
    )
    return signature_edges.unionByName(_build_edges(min_mac_pairs, rule))


def _find_neighbouring_groups(
    grouped_stays: DataFrame, rule: CompanionRule
) -> DataFrame:
    """Find pairs of groups that are in adjacent cells often enough for members to be linked.

    The smaller ``group`` comes first, since its stays are replicated for each pair.
    """
    group_sizes = grouped_stays.groupBy("group").agg(
        F.struct(F.count("*"), "group").alias("mac")
    )
    group_cells = join_aggregate(
        grouped_stays.select(*CELL_KEY, "group").distinct(), group_sizes, ["group"]
    )
    neighbours = salted_join(
        _explode_neighbour_cells(group_cells, FORWARD_OFFSETS),
        _prefix_other_columns(group_cells, CELL_KEY),
        CELL_KEY,
    )
    group_pairs = neighbours.filter(F.col("mac") != F.col("other_mac")).select(
        *ordered_pair(*PAIR_KEY), *STORE_DAY_KEY
    )
    return (
        _build_edges(group_pairs, rule)
        .select("mac.group", "other_mac.group")
        .toDF("group", "other_group")
    )


def _build_dense_cell_edges(dense_stays: DataFrame, rule: CompanionRule) -> DataFrame:
    """Build edges with the same connectivity as a full pairwise comparison of dense-cell stays.

    Only devices seen in dense cells on enough occasions are considered, and devices with identical
    stays are deduplicated. Same-cell edges merge them into groups. Candidate pairs are then
    generated per group, and devices are compared only across groups that are frequently adjacent.
    """
    occasions = dense_stays.groupBy("mac").agg(
        F.count_distinct(*STORE_DAY_KEY).alias("occasions")
    )
    frequent_devices = occasions.filter(F.col("occasions") >= rule.occasions)
    stays = materialize(
        join_aggregate(dense_stays, frequent_devices, ["mac"], "left_semi")
    )
    identical_pairs = materialize(
        _link_identical_devices(
            stays, *STORE_DAY_KEY, "arrival", "left_from", "left_until"
        )
    )
    stays = materialize(stays.join(identical_pairs, "mac", "left_anti"))

    same_cell_edges = materialize(_build_same_cell_edges(stays, rule))
    groups = connected_components(same_cell_edges).select(
        F.col("node").alias("mac"), "component"
    )
    grouped_stays = stays.join(groups, "mac", "left").withColumn(
        "group", F.coalesce("component", "mac")
    )
    grouped_stays = materialize(grouped_stays.drop("component"))

    group_pairs = materialize(_find_neighbouring_groups(grouped_stays, rule))
    probe_stays = materialize(salted_join(grouped_stays, group_pairs, ["group"]))
    join_keys = [*CELL_KEY, "other_group"]
    candidate_pairs = salted_join(
        _explode_neighbour_cells(probe_stays, NEIGHBOUR_OFFSETS),
        _prefix_other_columns(grouped_stays, CELL_KEY),
        join_keys,
    )
    return identical_pairs.union(same_cell_edges).unionByName(
        _build_edges(_filter_co_visits(candidate_pairs, rule), rule)
    )


def _build_all_edges(stays: DataFrame, rule: CompanionRule) -> DataFrame:
    def find_co_visits(
        probe_stays: DataFrame, offsets: list[tuple[int, int]]
    ) -> DataFrame:
        return _filter_co_visits(
            _explode_neighbour_cells(probe_stays, offsets).join(
                _prefix_other_columns(stays, CELL_KEY), CELL_KEY
            ),
            rule,
        )

    dense_cells = stays.groupBy(CELL_KEY).count().filter(F.col("count") > rule.crowd)
    if dense_cells.isEmpty():
        return _build_edges(find_co_visits(stays, FORWARD_OFFSETS), rule)

    dense_cells = materialize(dense_cells)
    dense_stays = materialize(stays.join(dense_cells, CELL_KEY, "left_semi"))
    sparse_stays = stays.join(dense_cells, CELL_KEY, "left_anti")
    sparse_co_visits = materialize(
        find_co_visits(sparse_stays, NEIGHBOUR_OFFSETS).distinct()
    )
    dense_co_visits = _find_co_visits_for_pairs(
        sparse_co_visits.select(PAIR_KEY).distinct(), dense_stays, rule
    )
    return _build_edges(
        sparse_co_visits.unionByName(dense_co_visits), rule
    ).unionByName(_build_dense_cell_edges(dense_stays, rule))


def find_companions(
    visits: DataFrame, rule: CompanionRule = CompanionRule()
) -> DataFrame:
    """Return each device that has a companion, with its group's lowest MAC address and size."""
    edges = _build_all_edges(materialize(_build_grid_stays(visits, rule)), rule)
    return connected_components(edges).toDF("mac", "group_mac", "group_size")

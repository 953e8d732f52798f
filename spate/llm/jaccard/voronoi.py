"""Voronoi partitioning of shingle sets, with boundary replication so that every similar pair shares a region.

Nearly all shingle sets are at Jaccard distance 1 from each other, so a few random pivots would replicate every set to
every region. The first level therefore uses one pivot per cluster, as many as the corpus needs, and finds candidate
pivots through shared shingles. Oversized regions are then split recursively around pivots sampled from their members.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from spate.llm.jaccard.shingles import ROUNDING_TOLERANCE
from spate.llm.jaccard.tiles import loads
from spate.operators.frames import stack
from spate.operators.ranking import first_per_key, top_per_key
from spate.operators.skew import skew_join
from spate.workspace import materialize

_PIVOT_VOTES_PER_SET = 8
_MIN_PIVOT_SIMILARITY = 0.5
_PIVOTS_PER_SPLIT = 8
_SIZE_CLASS_RATIO = 1.05
# A split must leave at most this fraction of a region's comparisons, which also bounds the recursion depth.
_MAX_SPLIT_COST_RATIO = 0.75


def assign_home_regions(sets: DataFrame) -> DataFrame:
    """Assign each set to a pivot, returning its ``id``, ``size``, ``pivot`` and ``similarity`` to that pivot.

    For each of a set's smallest shingles, the candidate pivot is the set with the lowest ``oddness`` for that shingle.
    A set with no sufficiently similar candidate becomes a pivot, and every other set is assigned to the nearest
    candidate that is a pivot. The assignment only affects the cost of the join.
    """
    min_shingles = sets.select(
        "id",
        "oddness",
        explode(F.slice("shingles", 1, _PIVOT_VOTES_PER_SET)).alias("shingle"),
    )
    shingle_pivots = min_shingles.groupBy("shingle").agg(
        F.min(struct("oddness", "id"))["id"].alias("pivot")
    )
    candidates = (
        skew_join(min_shingles, shingle_pivots, "shingle")
        .filter(col("id") != col("pivot"))
        .select("id", "pivot")
        .distinct()
    )
    candidates = materialize(
        _with_pivot_similarity(candidates, sets).filter(
            col("similarity") >= _MIN_PIVOT_SIMILARITY
        ),
        "pivot-offers",
    )

    valid_candidates = skew_join(
        candidates, candidates.select(col("id").alias("pivot")), "pivot", "anti"
    )
    nearest = first_per_key(valid_candidates, ["id"], [desc("similarity"), "pivot"])
    assignments = sets.select("id", "size").join(nearest, "id", "left")
    return assignments.withColumn("pivot", coalesce("pivot", "id")).fillna(
        {"similarity": 1.0}
    )


def outskirts(sets: DataFrame, assignments: DataFrame, threshold: float) -> DataFrame:
    """Filter ``assignments`` to sets that may match across regions. Both sides of every such match are retained.

    A set's distance to any other region is at least the fraction of its shingles that are exclusive to its own region.
    Exclusive shingles are counted for the pivot, using only negative hashes; a member has at least that many minus the
    pivot shingles it lacks. This lower bound prunes nearly every set, so few need a per-shingle check.
    """
    is_pivot = col("id") == col("pivot")
    sampled_shingle = explode(F.filter("shingles", lambda shingle: shingle < 0)).alias(
        "shingle"
    )
    postings = (
        sets.select("id", "shingles")
        .join(assignments, "id")
        .select("id", "pivot", sampled_shingle)
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("pivot").alias("pivot"),
        F.max("pivot").alias("last_pivot"),
        bool_or(is_pivot).alias("in_pivot"),
    )
    exclusive_counts = (
        shingle_stats.filter("in_pivot AND pivot = last_pivot")
        .groupBy("pivot")
        .agg(count("*").alias("n_private"))
    )
    pivots = (
        assignments.filter(is_pivot)
        .select("pivot", col("size").alias("pivot_size"))
        .join(exclusive_counts, "pivot", "left")
    )
    overlap = (
        (col("size") + col("pivot_size")) * col("similarity") / (1 + col("similarity"))
    )
    min_distance = (
        coalesce("n_private", lit(0)) - (col("pivot_size") - overlap)
    ) / col("size")
    return (
        skew_join(assignments, pivots, "pivot")
        .filter(min_distance <= 1 - threshold + ROUNDING_TOLERANCE)
        .select(*assignments.columns)
    )


def find_boundary_replicas(
    sets: DataFrame, assignments: DataFrame, threshold: float
) -> DataFrame:
    """Return the sets to replicate to a neighbouring region, with the same columns as `assign_home_regions`.

    If x matches a member y of the region with pivot p, then d(x, p) <= d(x, y) + d(y, p). Only sets within that bound
    are replicated, and only from the smaller of two regions, which avoids replicating very large regions.
    """
    boundary_candidates = materialize(
        outskirts(sets, assignments, threshold), "outskirts"
    )
    boundary_shingles = materialize(
        _find_boundary_shingles(sets, boundary_candidates, threshold), "region-borders"
    )
    region_sizes = assignments.groupBy("pivot").agg(
        struct(count("*"), "pivot").alias("precedence")
    )
    boundary_stats = boundary_shingles.groupBy("shingle", "pivot").agg(
        F.max(_jaccard_distance()).alias("reach"),
        F.max("rest").alias("rest"),
        F.min("size").alias("size"),
    )
    boundary_stats = skew_join(boundary_stats, region_sizes, "pivot").select(
        "shingle", struct("*").alias("region")
    )
    smaller, larger = col("region"), col("host")
    min_overlap = threshold / (1 + threshold) * (smaller["size"] + larger["size"])
    region_pairs = boundary_stats.join(
        boundary_stats.withColumnRenamed("region", "host"), "shingle"
    ).filter(
        (smaller["precedence"] < larger["precedence"])
        & (
            least(smaller["rest"], larger["rest"])
            >= min_overlap * (1 - ROUNDING_TOLERANCE)
        )
    )
    neighbours = region_pairs.groupBy(
        smaller["pivot"].alias("home"), larger["pivot"].alias("pivot")
    ).agg(F.max(larger["reach"]).alias("reach"))
    boundary_sets = boundary_shingles.select(
        "id", "size", col("pivot").alias("home")
    ).distinct()
    replicas = _with_pivot_similarity(
        skew_join(boundary_sets, neighbours, "home"), sets
    )
    return replicas.filter(
        _jaccard_distance() <= col("reach") + (1 - threshold) + ROUNDING_TOLERANCE
    ).select(*assignments.columns)


def split_oversized_regions(
    members: DataFrame, sets: DataFrame, threshold: float, capacity: int
) -> DataFrame:
    """Split oversized regions until they fit ``capacity`` or further splits save too few comparisons.

    ``members`` has columns ``region``, ``is_probe``, ``id`` and ``size``. A matching probe and target that share a
    region before the split share exactly one afterwards.
    """
    members, oversized = _materialize_and_find_oversized(members, capacity)
    if oversized.isEmpty():
        return members
    completed = [skew_join(members, oversized, "region", "anti")]
    by_size = _partition_by_size(
        skew_join(members, oversized, "region", "semi"), sets, threshold
    )
    members, oversized = _materialize_and_find_oversized(by_size, capacity)
    while not oversized.isEmpty():
        cells = materialize(
            _partition_by_pivot(
                skew_join(members, oversized, "region"), sets, 1 - threshold
            ),
            "cells",
        )
        cost = col("probe_load").cast("double") * col("target_load")
        split_costs = (
            loads(cells, "cell").groupBy("region").agg(F.sum(cost).alias("work_after"))
        )
        splittable = (
            oversized.join(split_costs, "region")
            .filter(col("work_after") <= _MAX_SPLIT_COST_RATIO * cost)
            .select("region")
        )
        completed.append(skew_join(members, splittable, "region", "anti"))
        by_pivot = (
            skew_join(cells, splittable, "region", "semi")
            .drop("region")
            .withColumnRenamed("cell", "region")
        )
        members, oversized = _materialize_and_find_oversized(by_pivot, capacity)
    return stack([*completed, members])


def _materialize_and_find_oversized(
    members: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized members and the loads of regions whose probe and target sides both exceed capacity."""
    members = materialize(members, "regions")
    return members, materialize(
        loads(members).filter(least("probe_load", "target_load") > capacity), "crowded"
    )


def _partition_by_size(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Bucket each region's targets by size, and replicate a probe only to buckets where it could meet the threshold.

    Independently edited copies of one text are roughly equidistant, so pivots cannot separate them. However, their
    edits introduce shingles that are unique within the region, which lowers the upper bound on their overlap.
    """
    region_sets = members.select("region", "id").distinct().join(sets, "id")
    by_shingle = region_sets.select(
        "region", "id", explode("shingles").alias("shingle")
    ).groupBy("region", "shingle")
    shingle_stats = by_shingle.agg(
        F.min("id").alias("id"), F.max("id").alias("last_id")
    )
    exclusive_counts = (
        shingle_stats.filter("id = last_id")
        .groupBy("region", "id")
        .agg(count("*").alias("n_private"))
    )

    targets = members.filter("NOT is_probe").withColumn(
        "size_class", floor(log(_SIZE_CLASS_RATIO, "size"))
    )
    size_bounds = targets.groupBy("region", "size_class").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    probes = skew_join(
        members.filter("is_probe").join(exclusive_counts, ["region", "id"], "left"),
        size_bounds,
        "region",
    )
    max_overlap = least(col("size") - coalesce("n_private", lit(0)), "most")
    union_size = col("size") + greatest("least", max_overlap) - max_overlap
    return stack(
        side.select(
            xxhash64("region", "size_class").alias("region"), "is_probe", "id", "size"
        )
        for side in (
            targets,
            probes.filter(max_overlap / union_size >= threshold - ROUNDING_TOLERANCE),
        )
    )


def _partition_by_pivot(
    members: DataFrame, sets: DataFrame, radius: float
) -> DataFrame:
    """Split each region into Voronoi cells around sampled pivots.

    Rows on the side with the higher load are assigned to their nearest pivot. Rows on the other side are replicated to
    every pivot at most ``2 * radius`` farther away than their nearest one.
    """
    members = members.withColumn(
        "stays", col("is_probe") == (col("probe_load") > col("target_load"))
    )
    pivots = top_per_key(
        members.filter("stays"),
        ["region"],
        [xxhash64("region", "id")],
        _PIVOTS_PER_SPLIT,
        "draw",
    )
    candidates = _with_pivot_similarity(
        skew_join(members, pivots.select("region", col("id").alias("pivot")), "region"),
        sets,
    )
    by_distance = Window.partitionBy("region", "is_probe", "id").orderBy(
        _jaccard_distance(), xxhash64("id", "pivot")
    )
    within_bound = (
        _jaccard_distance()
        <= first(_jaccard_distance()).over(by_distance)
        + 2 * radius
        + ROUNDING_TOLERANCE
    )
    is_assigned = when(col("stays"), row_number().over(by_distance) == 1).otherwise(
        within_bound
    )
    cells = candidates.withColumn("chosen", is_assigned).filter("chosen")
    return cells.select(
        "region", xxhash64("region", "pivot").alias("cell"), "is_probe", "id", "size"
    )


def _find_boundary_shingles(
    sets: DataFrame, assignments: DataFrame, threshold: float
) -> DataFrame:
    """Apply a prefix filter to find the shingles that could be a set's first in common with a match in another region.

    Shingles that occur in several regions are ordered from rare to common. The entire overlap of two matching sets
    lies in the suffix starting at their first shared shingle, so shingles whose suffix length (``rest``) is too small
    are pruned. This prevents boilerplate from making all regions neighbours.
    """
    postings = (
        sets.select("id", "shingles")
        .join(assignments, "id")
        .select("id", "pivot", explode("shingles").alias("shingle"))
    )
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min("pivot") != F.max("pivot")).alias("crosses"),
        count_if(col("id") == col("pivot")).alias("n_pivots"),
    )
    cross_region = skew_join(
        postings.drop("pivot"),
        shingle_stats.filter("crosses").hint("shuffle_hash"),
        "shingle",
    )
    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("n_pivots"), "shingle")
    )
    ranked = cross_region.select("id", "shingle", suffix_length.alias("rest")).join(
        assignments, "id"
    )
    return ranked.filter(col("rest") >= (threshold - ROUNDING_TOLERANCE) * col("size"))


def _with_pivot_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact Jaccard ``similarity`` of each row's ``id`` and ``pivot``. A pivot's rows may span many tasks."""
    pivots = sets.select(
        col("id").alias("pivot"), col("shingles").alias("pivot_shingles")
    )
    pivots = pivots.join(pairs.select("pivot").distinct(), "pivot")
    joined = skew_join(pairs.join(sets.select("id", "shingles"), "id"), pivots, "pivot")
    overlap = size(array_intersect("shingles", "pivot_shingles"))
    similarity = overlap / (size("shingles") + size("pivot_shingles") - overlap)
    return joined.select(*pairs.columns, similarity.alias("similarity"))


def _jaccard_distance() -> Column:
    return 1 - col("similarity")

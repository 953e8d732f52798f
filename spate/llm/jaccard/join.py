"""Find documents whose word shingles meet a Jaccard similarity threshold, as pairs (links), groups or link counts.

1. Deduplicate identical shingle sets and prune sets that provably have no match.
2. Partition the rest into Voronoi regions around pivots, replicating boundary sets to neighbouring regions based on
   triangle-inequality bounds.
3. Split oversized regions in the same way, then run an exact join within each final region.

Null text and text without words produce an empty set and match nothing. Rows with a null id also match nothing. Each
id is assumed to identify one text: rows with the same id get the same result, with one output row per input row.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from spate.llm.jaccard.shingles import (
    ROUNDING_TOLERANCE,
    fingerprints,
    sets_with_company,
)
from spate.llm.jaccard.tiles import find_region_links, count_region_links
from spate.llm.jaccard.voronoi import (
    assign_home_regions,
    split_oversized_regions,
    find_boundary_replicas,
)
from spate.operators.components import connected_components
from spate.operators.frames import stack
from spate.operators.skew import skew_join, repartition_across_cores
from spate.session import session_options
from spate.workspace import cached, materialize

_OPTIONS = {
    # Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since each is copied several times during transfer to the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class JoinOptions:
    """Options for the similarity join.

    ``width`` is the number of words per shingle and ``threshold`` is the minimum Jaccard similarity for a link. Each
    task holds about ``2 * capacity`` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    capacity: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1."
            )


def find_similar_pairs(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets (``left_id``, ``right_id``, ``similarity``) and the set membership.

    Each set is identified by its smallest ``doc_id``. The second DataFrame maps every input row to that ``set_id``
    and its ``n_shingles``.
    """
    with _build_regions(docs, options) as (membership, sets, primaries, replicas):
        links = materialize(
            _similarity_join(
                stack([primaries, replicas]), primaries, sets, options, spanning=False
            ),
            "links",
        )
    pair_ids = least("probe", "target").alias("left_id"), greatest(
        "probe", "target"
    ).alias("right_id")
    return links.select(*pair_ids, "similarity").distinct(), membership


def find_similarity_groups(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_id`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component. Two sets that both link to their pivot are
    transitively connected and need no comparison. A large group of near-duplicates therefore costs about one distance
    computation per member instead of one per pair.
    """
    with _build_regions(docs, options) as (membership, sets, primaries, replicas):
        return _assign_components(
            membership, sets, stack([primaries, replicas]), options
        )


def link_counts(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """Return `find_similarity_groups` plus ``n_links``, the exact count of other matching rows, including duplicates.

    Pairs are never materialized. Sets within half the join radius of their pivot all link to each other and are
    counted without comparison. The rest are compared tile by tile, so for a large, loosely connected group, counting
    costs more than grouping.
    """
    with _build_regions(docs, options) as (membership, sets, primaries, replicas):
        groups = _assign_components(
            membership, sets, stack([primaries, replicas]), options
        )
        by_set = membership.filter(col("n_shingles") > 0).groupBy(
            col("set_id").alias("id")
        )
        partial_counts = stack(
            [
                by_set.agg((count("*") - 1).alias("n_links")),
                _count_links(sets, primaries, replicas, options),
            ]
        )
        totals = materialize(
            partial_counts.groupBy("id").agg(F.sum("n_links").alias("n_links")),
            "link-counts",
        )
    groups_with_counts = skew_join(
        groups, totals.withColumnRenamed("id", "set_id"), "set_id", "left"
    )
    return groups_with_counts.select(
        *groups.columns, coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep one row per similarity group, choosing the smallest id. All columns and all rows with a null id are kept.

    Only ids with rows to drop are joined to the documents, and only documents with duplicate ids are aggregated.
    """
    by_doc_id = (
        find_similarity_groups(docs, options).dropna(subset="doc_id").groupBy("doc_id")
    )
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("stays")
    ids_to_dedupe = materialize(
        by_doc_id.agg(is_canonical, count("*").alias("n_rows")).filter(
            "NOT stays OR n_rows > 1"
        ),
        "surplus-ids",
    )
    repeated_canonical_ids = materialize(ids_to_dedupe.filter("stays"), "repeated-ids")
    rows = docs.select("doc_id", struct("*").alias("doc"))
    deduplicated = rows.join(repeated_canonical_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )
    return (
        rows.join(ids_to_dedupe, "doc_id", "anti")
        .unionByName(deduplicated)
        .select("doc.*")
    )


@contextmanager
def _build_regions(
    docs: DataFrame, options: JoinOptions
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame, DataFrame]]:
    """Yield the set membership, candidate sets, primary (home) region assignments and boundary replicas."""
    with session_options(docs.sparkSession, _OPTIONS):
        rows = materialize(fingerprints(docs, options.width), "fingerprints")
        is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        by_fingerprint = rows.filter(is_linkable).groupBy("fingerprint", "n_shingles")
        distinct_sets = materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
            ),
            "equal-sets",
        )
        canonical_ids = distinct_sets.select("fingerprint", col("doc_id").alias("head"))
        set_id = when(is_linkable, col("head")).otherwise(col("doc_id")).alias("set_id")
        membership = rows.join(canonical_ids, "fingerprint", "left").select(
            "doc_id", "n_shingles", set_id
        )

        sets = materialize(
            sets_with_company(
                docs, distinct_sets, options.width, 1 - options.threshold
            ),
            "sets",
        )
        # Partition by id once and cache, so that later joins do not reshuffle the sets.
        with cached(
            repartition_across_cores(sets, "id").sortWithinPartitions("id")
        ) as sets:
            primaries = materialize(assign_home_regions(sets), "homes")
            yield membership, sets, primaries, materialize(
                find_boundary_replicas(sets, primaries, options.threshold), "guests"
            )


def _assign_components(
    membership: DataFrame, sets: DataFrame, members: DataFrame, options: JoinOptions
) -> DataFrame:
    matches_pivot = col("similarity") >= options.threshold
    links = _similarity_join(
        members.filter(~matches_pivot), members, sets, options, spanning=True
    )
    nodes = connected_components(
        members.filter(matches_pivot)
        .select("id", "pivot")
        .union(links.drop("similarity"))
    )
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    component_ids = skew_join(nodes, min_ids, "component").select(
        col("node").alias("set_id"), "smallest"
    )
    return skew_join(membership, component_ids, "set_id", "left").select(
        *membership.columns, coalesce("smallest", "set_id").alias("component_id")
    )


def _count_links(
    sets: DataFrame, primaries: DataFrame, replicas: DataFrame, options: JoinOptions
) -> DataFrame:
    """Return partial counts (``id``, ``n_links``) that sum to each set's number of links to rows of other sets."""
    in_core = col("similarity") >= (1 + options.threshold) / 2 + ROUNDING_TOLERANCE
    core = primaries.filter(in_core)
    non_core = primaries.filter(~in_core)
    core_counts = core.join(sets.select("id", "n_rows"), "id")
    core_counts = skew_join(
        core_counts,
        core_counts.groupBy("pivot").agg(F.sum("n_rows").alias("core_rows")),
        "pivot",
    )
    core_link_counts = core_counts.select(
        "id", (col("core_rows") - col("n_rows")).alias("n_links")
    )

    # Skip replica-replica pairs; they are compared in the home region of one of the two sets.
    join_sides = (
        (core, stack([non_core, replicas])),
        (non_core, stack([primaries, replicas])),
        (replicas, primaries),
    )
    members = stack(
        _union_join_sides(*sides, xxhash64("pivot", lit(i)))
        for i, sides in enumerate(join_sides)
    )
    regions = split_oversized_regions(
        members, sets, options.threshold, options.capacity
    )
    return stack(
        [
            core_link_counts,
            count_region_links(regions, sets, options.threshold, options.capacity),
        ]
    )


def _similarity_join(
    probes: DataFrame,
    targets: DataFrame,
    sets: DataFrame,
    options: JoinOptions,
    spanning: bool,
) -> DataFrame:
    regions = split_oversized_regions(
        _union_join_sides(probes, targets, col("pivot")),
        sets,
        options.threshold,
        options.capacity,
    )
    return find_region_links(
        regions, sets, options.threshold, options.capacity, spanning
    )


def _union_join_sides(
    probes: DataFrame, targets: DataFrame, region: Column
) -> DataFrame:
    return stack(
        side.select(
            region.alias("region"), lit(is_probe).alias("is_probe"), "id", "size"
        )
        for side, is_probe in ((probes, True), (targets, False))
    )

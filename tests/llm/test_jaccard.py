"""Tests for the metric-space similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from spate.llm import queries
from spate.llm.jaccard.join import (
    JoinOptions,
    drop_near_duplicates,
    link_counts,
    find_similar_pairs,
)
from spate.llm.jaccard.voronoi import outskirts, split_oversized_regions
from spate.llm.tables import literal_table
from tests.llm import corpus
from tests.support.compare import assert_rows, final_plan


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size or 1)


def components(rows: list[tuple]) -> dict[int, int]:
    sets = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if (
            component_ids[left] != component_ids[right]
            and jaccard(sets[left], sets[right]) >= 0.8
        ):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return component_ids


def generate_near_duplicate_texts() -> list[str]:
    """Generate similarity chains, clusters near the threshold, nested prefixes, shared boilerplate and exact duplicates."""
    rng, texts = random.Random(4), []
    base_words = corpus.generate_text(1, 600).split()
    boilerplate = corpus.generate_text(2, 90)
    texts += [
        " ".join(base_words[start : start + 94])
        for start in (*range(0, 200, 10), *range(201, 500, 7))
    ]
    texts += [
        " ".join(base_words[::-1][:size])
        for size in (8, 9, 10, 44, 54, 67, 84, 104, 130)
    ]
    for seed, n_edits in ((3, 1), (4, 2), (5, 3)):
        for _ in range(45):
            words = corpus.generate_text(seed, 100).split()
            for _ in range(rng.randint(n_edits - 1, n_edits + 1)):
                words[rng.randrange(0, 100, 9)] = rng.choice(["x", "y"])
            texts.append(" ".join(words))
    texts += [
        f"{boilerplate} {corpus.generate_text(100 + i, 6 + i)}" for i in range(30)
    ]
    texts += [
        "Few words",
        "few\tWORDS ",
        "few words É",
        "few words é",
        "go " * 5,
        "go " * 500,
        *[boilerplate] * 20,
    ]
    return rng.sample(texts, len(texts))


def test_connected_components_match_brute_force(spark, small_dir, tmp_path):
    rows = (
        corpus.read_input_rows(small_dir, "documents")
        + corpus.documents(generate_near_duplicate_texts(), 5000)
        + corpus.edge_case_documents()
    )
    component_ids = components(rows)
    result_df = queries.near_duplicate_groups(
        spark, corpus.folder(spark, tmp_path, documents=rows)
    )
    expected = [
        (row[0], len(shingles(row[1])), component_ids.get(row[0])) for row in rows
    ]
    assert_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)


@pytest.mark.parametrize(
    "options", [JoinOptions(capacity=2500), JoinOptions(width=2, threshold=0.45)]
)
def test_finds_all_pairs_across_boundaries_and_in_oversized_regions(spark, options):
    rows = corpus.documents(generate_near_duplicate_texts())
    set_ids = {}
    for doc_id, text, *_ in rows:
        set_ids.setdefault(shingles(text, options.width), doc_id)
    scored_pairs = [
        (set_ids[left], set_ids[right], jaccard(left, right))
        for left, right in combinations(set_ids, 2)
    ]
    pairs_df, membership_df = find_similar_pairs(
        corpus.create_corpus_df(spark, rows), options
    )
    assert_rows(
        pairs_df, [pair for pair in scored_pairs if pair[2] >= options.threshold]
    )
    expected_membership = [
        (doc_id, set_ids[shingles(text, options.width)]) for doc_id, text, *_ in rows
    ]
    assert_rows(membership_df.select("doc_id", "set_id"), expected_membership)


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    rows = corpus.documents(texts + texts[::5]) + corpus.edge_case_documents()
    sets = [shingles(row[1] if row[0] is not None else None) for row in rows]
    component_ids = components(rows)
    edges = (
        pair
        for pair in combinations(range(len(rows)), 2)
        if jaccard(sets[pair[0]], sets[pair[1]]) >= 0.8
    )
    degrees = Counter(node for pair in edges for node in pair)
    result_df = link_counts(
        corpus.create_corpus_df(spark, rows), JoinOptions(capacity=4000)
    )
    expected = [
        (row[0], component_ids.get(row[0]), degrees[i]) for i, row in enumerate(rows)
    ]
    assert_rows(result_df.select("doc_id", "component_id", "n_links"), expected)


def test_link_counts_are_empty_for_empty_input(spark):
    assert (
        link_counts(corpus.create_corpus_df(spark, []))
        .select("doc_id", "n_links")
        .isEmpty()
    )


def create_shingles_df(spark, sets: dict[int, frozenset]):
    return literal_table(
        spark,
        [(set_id, sorted(shingle_set)) for set_id, shingle_set in sets.items()],
        "id long, shingles array<long>",
    )


def count_candidate_pairs(
    spark, sets: dict[int, frozenset], threshold: float, capacity: int
) -> tuple[Counter, int]:
    """Split one region containing all sets. Return each candidate pair's count and the number of regions with a probe."""
    rows = [
        (0, is_probe, set_id, len(shingle_set))
        for set_id, shingle_set in sets.items()
        for is_probe in (True, False)
    ]
    members_df = literal_table(
        spark, rows, "region long, is_probe boolean, id long, size int"
    )
    regions_df = split_oversized_regions(
        members_df, create_shingles_df(spark, sets), threshold, capacity
    )
    probes, targets = (
        regions_df.filter(predicate).select("region", "id").collect()
        for predicate in ("is_probe", "NOT is_probe")
    )
    pair_counts = Counter(
        (probe.id, target.id)
        for probe in probes
        for target in targets
        if probe.region == target.region
    )
    return pair_counts, len({row.region for row in probes})


def test_outskirts_returns_only_cross_boundary_candidates(spark):
    starts = {0: 0, 1: 5, 2: 30, 3: 40, 4: 70, 5: 75, 6: 500}
    pivots = [0, 0, 0, 4, 4, 4, 6]
    sets = {
        set_id: frozenset(range(start - 1000, start - 900))
        for set_id, start in starts.items()
    }
    rows = [
        (set_id, 100, pivot, jaccard(sets[set_id], sets[pivot]))
        for set_id, pivot in enumerate(pivots)
    ]
    assignments_df = literal_table(
        spark, rows, "id long, size int, pivot long, similarity double"
    )
    assert jaccard(sets[2], sets[3]) >= 0.8
    assert_rows(
        outskirts(create_shingles_df(spark, sets), assignments_df, 0.8), rows[2:4]
    )


def test_sets_with_many_unique_shingles_are_paired_only_with_small_enough_sets(spark):
    sets = {
        i: frozenset([*range(85), *range(100 * i, 100 * i + 15)]) for i in range(1, 200)
    }
    sets |= {0: frozenset(range(85)), 200: sets[1] - {0} | {-1}}
    pair_counts, _ = count_candidate_pairs(spark, sets, threshold=0.8, capacity=2000)
    similar_pairs = [
        (left, right)
        for left, right in permutations(sets, 2)
        if jaccard(sets[left], sets[right]) >= 0.8
    ]
    assert (1, 200) in similar_pairs and (7, 0) in similar_pairs
    assert {pair_counts[pair] for pair in similar_pairs} == {1}
    assert {target for probe, target in pair_counts if probe not in (0, 1, 200)} == {0}


def test_oversized_region_is_split_recursively_and_emits_each_similar_pair_once(spark):
    sets = {i: frozenset(range(i, i + 600)) for i in range(400)}
    pair_counts, n_regions = count_candidate_pairs(
        spark, sets, threshold=0.99, capacity=20 * 700
    )
    similar_pairs = [
        (left, right) for left in sets for right in sets if abs(left - right) <= 3
    ]
    assert jaccard(sets[0], sets[3]) >= 0.99 > jaccard(sets[0], sets[4])
    assert {pair_counts[pair] for pair in similar_pairs} == {1}
    assert n_regions > 8 and pair_counts.total() < 0.1 * len(sets) ** 2


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    rows = (
        corpus.documents(generate_near_duplicate_texts()[:80])
        + corpus.edge_case_documents()
    )
    retained_ids = {None, *components(rows).values()}
    expected_df = corpus.create_corpus_df(
        spark, [row for row in dict.fromkeys(rows) if row[0] in retained_ids]
    )
    assert_rows(drop_near_duplicates(corpus.create_corpus_df(spark, rows)), expected_df)


def test_deduplication_avoids_shuffling_text_when_duplicates_are_few(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert "Exchange hashpartitioning" not in final_plan(drop_near_duplicates(docs_df))

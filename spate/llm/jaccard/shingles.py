"""Build distinct shingle sets from documents and select the candidates for the similarity join.

Shingle sets are larger than the source text, so they are recomputed on demand and materialized only for the few
candidate documents. Shingles are 64-bit hashes: the collision probability between two sets of 1,000 shingles is about
1 in 10**13.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, size

from spate.llm.columns import text_or_empty
from spate.llm.hashing import ngram_hashes, word_hashes
from spate.session import shipped
from spate.workspace import materialize

# Added to distances in every pruning check, so that floating-point rounding cannot drop a pair at the threshold.
ROUNDING_TOLERANCE = 1e-9

_TEXTS_PER_BATCH = 512
# Oversampling factor, relative to the number of shingles needed to prove that a set has no match.
_WITNESS_MARGIN = 1.4


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles, after lowercasing ASCII letters.

    A text with fewer than ``width`` words, but at least one, produces a single shingle.
    """
    words = word_hashes(text.lower())
    hashes = np.sort(ngram_hashes(words, min(width, len(words))).view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a 128-bit ``fingerprint`` of the shingle set for every row."""

    def compute_fingerprints(sets: list[np.ndarray]) -> dict[str, pa.Array]:
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(digests, pa.binary()),
        }

    return _map_shingle_sets(
        docs, width, compute_fingerprints, "n_shingles long, fingerprint binary"
    )


def sets_with_company(
    docs: DataFrame, distinct_sets: DataFrame, width: int, radius: float
) -> DataFrame:
    """Return the candidate sets that may be within Jaccard distance ``radius`` of another set.

    ``distinct_sets`` holds each set's smallest ``doc_id``, ``n_rows`` and ``n_shingles``. The result has the columns
    ``id``, ``shingles``, ``size``, ``n_rows`` and ``oddness``.

    A set's distance to any other is at least the fraction of its shingles that are unique to it. ``oddness`` is a lower
    bound on that fraction, computed over a fixed hash range across all documents, so pruned sets provably have no match.
    """
    hash_cutoff = min(int((_WITNESS_MARGIN * radius - 0.5) * 2**64), 2**63 - 1)

    def sample_shingles(sets: list[np.ndarray]) -> dict[str, pa.Array]:
        return _to_arrow_lists(
            [shingles[: np.searchsorted(shingles, hash_cutoff)] for shingles in sets]
        )

    sampled = _map_shingle_sets(
        docs.filter(col("doc_id").isNotNull()),
        width,
        sample_shingles,
        "shingles array<long>",
    )
    by_shingle = sampled.select("doc_id", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    doc_frequencies = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
    )
    # A shingle is unique to a set if and only if it occurs in the same number of rows as that set.
    unique_counts = doc_frequencies.groupBy("doc_id", "n_rows").count()
    unique_ratio = (coalesce("count", lit(0)) / col("n_shingles")).alias("oddness")
    candidates = distinct_sets.join(unique_counts, ["doc_id", "n_rows"], "left").select(
        "doc_id", "n_rows", unique_ratio
    )
    candidates = materialize(
        candidates.filter(col("oddness") <= radius + ROUNDING_TOLERANCE),
        "sets-with-company",
    )

    texts = (
        docs.select("doc_id", "text")
        .join(candidates.hint("shuffle_hash"), "doc_id")
        .dropDuplicates(["doc_id"])
    )
    sets = _map_shingle_sets(
        texts, width, _to_arrow_lists, "shingles array<long>", "n_rows", "oddness"
    )
    return sets.withColumnRenamed("doc_id", "id").withColumn("size", size("shingles"))


def _map_shingle_sets(
    docs: DataFrame,
    width: int,
    func: Callable[[list[np.ndarray]], dict[str, pa.Array]],
    output_fields: str,
    *keep_cols: str,
) -> DataFrame:
    @shipped
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_TEXTS_PER_BATCH)
        ):
            sets = [shingle_set(text, width) for text in chunk["text"].to_pylist()]
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", *keep_cols)} | func(sets)
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        *keep_cols,
        text_or_empty().cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        map_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {output_fields}",
    )


def _to_arrow_lists(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return {"shingles": pa.ListArray.from_arrays(offsets, np.concatenate(sets))}

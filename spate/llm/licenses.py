"""License detection using n-gram matching and diagonal voting.

A word n-gram at position ``i`` of a document that matches position ``j`` of a template votes for diagonal ``i - j``.
An exact copy puts all its votes on one diagonal, and each inserted or deleted word shifts later votes by one.
Neighbouring diagonals are merged into a span, which is then verified by its edit distance from the template.

Votes include their encoded words, so verification does not reread the documents and their text is never shuffled.
"""

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    posexplode,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spate.llm.columns import ascii_lower, row_key, text_or_empty, words
from spate.llm.license_texts import TEMPLATES, LicenseTemplate
from spate.llm.tables import literal_table
from spate.workspace import materialize

# Matches digits, lower-case ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Spans are compared as strings with one character per word: code points from _FIRST_SYMBOL up, or _GAP if unmatched.
_FIRST_SYMBOL = 0x10000
_GAP = "?"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 8,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` for every row. Null or empty text has no words or matches.

    Each match has ``start`` and ``end`` (zero-based word offsets, end exclusive), a ``template`` index, a ``label`` and
    a ``similarity``: one minus the word-level edit distance divided by the template length. Words not covered by a
    shared n-gram count as edits. Up to ``max_shift`` consecutive words may be inserted or deleted. Matches may overlap
    and are sorted by start and template. The templates are broadcast, so they must fit in memory.
    """
    template_tokens = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if not all(template_tokens):
        raise ValueError("Every template needs a word.")
    ngram_table, template_table = _build_template_tables(
        docs.sparkSession, templates, template_tokens, ngram_size
    )
    ngram_sizes = sorted({min(ngram_size, len(tokens)) for tokens in template_tokens})

    hits = _extract_ngrams(docs, ngram_sizes).join(
        broadcast(ngram_table), "hash", "left"
    )
    is_vote = col("gram") == col("template_gram")
    hits = hits.filter(col("gram").isNull() | is_vote).drop(
        "hash", "gram", "template_gram"
    )
    hits = materialize(hits, "license-votes")

    votes = hits.filter(col("template").isNotNull())
    spans = _verify_matches(
        _merge_diagonals(votes, template_table, max_shift), template_table
    )
    accepted = spans.filter(
        col("similarity") >= when(col("exact"), 1.0).otherwise(min_similarity)
    )
    match = struct("start", "template", "end", "label", "similarity")
    doc_matches = accepted.groupBy("row_key").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    results = hits.filter(col("template").isNull()).join(doc_matches, "row_key", "left")
    return results.select(
        "row_key.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _build_template_tables(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_tokens: list[list[str]],
    ngram_size: int,
) -> tuple[DataFrame, DataFrame]:
    word_to_symbol = dict(
        zip(
            sorted({word for tokens in template_tokens for word in tokens}),
            map(chr, count(_FIRST_SYMBOL)),
        )
    )
    ngram_rows, template_rows = [], []
    for template_id, (template, tokens) in enumerate(zip(templates, template_tokens)):
        size, symbols = min(ngram_size, len(tokens)), "".join(
            map(word_to_symbol.get, tokens)
        )
        offsets = range(len(tokens) - size + 1)
        ngram_rows += [
            (template_id, i, " ".join(tokens[i : i + size]), symbols[i : i + size])
            for i in offsets
        ]
        template_rows.append(
            (template_id, template.label, template.exact, len(offsets), symbols)
        )
    ngram_table = literal_table(
        spark,
        ngram_rows,
        "template int, offset int, template_gram string, symbols string",
    )
    return (
        ngram_table.withColumn("hash", xxhash64("template_gram")),
        literal_table(
            spark,
            template_rows,
            "template int, label string, exact boolean, n_grams int, wording string",
        ),
    )


def _extract_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return all n-grams of each size with their ``position``, plus a sentinel row (null ``gram``) per document."""
    tokens = col("words")

    def build_ngrams(size: int) -> Column:
        start_words = F.slice(tokens, 1, greatest(F.size(tokens) - size + 1, lit(0)))
        return transform(
            start_words,
            lambda word, i: concat_ws(
                " ", word, *(tokens[i + n] for n in range(1, size))
            ),
        )

    tokenized = docs.select(
        row_key(), words(ascii_lower(text_or_empty()), WORD_PATTERN).alias("words")
    )
    tokenized = tokenized.withColumn("n_words", F.size(tokens).cast("long"))
    ngram_arrays = array(
        array(lit(None).cast("string")), *map(build_ngrams, ngram_sizes)
    )
    ngrams = tokenized.select(
        "row_key", "n_words", explode(ngram_arrays).alias("grams")
    )
    ngrams = ngrams.select(
        "row_key", "n_words", posexplode("grams").alias("position", "gram")
    )
    return ngrams.withColumn("hash", xxhash64("gram"))


def _merge_diagonals(
    votes: DataFrame, template_table: DataFrame, max_shift: int
) -> DataFrame:
    """Merge nearby diagonals into bands of sorted ``votes``. Exact templates require all n-grams on one diagonal."""
    diagonal = (col("position") - col("offset")).alias("diagonal")
    diagonals = votes.groupBy("row_key", "template", diagonal).agg(
        collect_set(struct("position", "symbols")).alias("votes")
    )
    diagonals = diagonals.join(broadcast(template_table), "template")
    diagonals = diagonals.filter(~col("exact") | (F.size("votes") == col("n_grams")))
    by_diagonal = Window.partitionBy("row_key", "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(by_diagonal)
    is_new_band = col("exact") | (shift > least(lit(max_shift), col("n_grams") / 2))
    bands = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(by_diagonal)
    )
    merged = sort_array(flatten(collect_list("votes")))
    return bands.groupBy("row_key", "template", "band").agg(merged.alias("votes"))


def _verify_matches(bands: DataFrame, template_table: DataFrame) -> DataFrame:
    votes = col("votes")
    last_vote = element_at("votes", -1)

    def build_segment(vote: Column, i: Column) -> Column:
        length = coalesce(
            get(votes, i + 1)["position"] - vote["position"], F.length(vote["symbols"])
        )
        return rpad(vote["symbols"], length, lit(_GAP))

    edit_distance = levenshtein(
        array_join(transform(votes, build_segment), ""), "wording"
    )
    return bands.join(broadcast(template_table), "template").withColumns(
        {
            "start": votes[0]["position"].cast("long"),
            "end": (last_vote["position"] + F.length(last_vote["symbols"])).cast(
                "long"
            ),
            "similarity": 1 - edit_distance / F.length("wording"),
        }
    )

"""Queries that run each operator over a full corpus table and summarise the result in flat columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    rint,
    sha2,
    size,
    sort_array,
    transform,
)

from spate.llm import (
    byte_bpe,
    quality_classifier,
    quality_rules,
    recipe,
    secrets,
    vector_search,
)
from spate.llm.archives.reader import read_index, read_records, resolve_revisits
from spate.llm.archives.writer import write_packages
from spate.llm.jaccard.join import find_similarity_groups
from spate.llm.license_texts import FAMILY_NAMES
from spate.llm.licenses import scan_licenses
from spate.llm.tables import read_corpus_table
from spate.llm.url_filter import apply_url_rules, create_rule_table
from spate.workspace import materialize, new_folder


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans, with counts by kind and verdict."""
    docs = read_corpus_table(spark, sf_dir, "documents")

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secrets.spans_by_document(docs, recipe.find_corpus_secrets(docs)).select(
        "doc_id",
        *(
            size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_KINDS
        ),
        sha2(format_spans(filter_spans("kind", *secrets.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        *(
            size(filter_spans("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, read them back and return each record's metadata."""
    packages = write_packages(
        read_corpus_table(spark, sf_dir, "pages"), new_folder(spark, "web-archive")
    )
    records = read_records(read_index(packages)).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records = materialize(records.drop("payload", "url", "date"), "archive-records")
    resolved = resolve_revisits(records, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's language posteriors, plus its sampling rate and copy count for the target language mix."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    mixture = recipe.fit_language_mixture(docs, labels)
    posteriors = (
        col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(mixture.target_tokens)
    )
    rows = mixture.rates.withColumn(
        "doc_id", explode(array_repeat("row_key.doc_id", col("n_rows").cast("int")))
    )
    return rows.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking pairs with Jaccard similarity >= 0.8 on five-word shingles."""
    groups = find_similarity_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "set_id")


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and results under the minimal and prose policies."""
    metrics = materialize(
        quality_rules.compute_quality_metrics(
            read_corpus_table(spark, sf_dir, "documents")
        ),
        "quality-ledger",
    )
    base_failed = ~quality_rules.MINIMAL_POLICY.keeps(col("failed_bits"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_rules.apply_policy(metrics).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, quantising components in 1/256 steps."""
    vector = transform("embedding", lambda x: _floor(256 * x.cast("double"))).alias(
        "vector"
    )
    embeddings = read_corpus_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    queries = embeddings.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    neighbours = vector_search.search(
        vector_search.build_index(embeddings), queries, k=5
    )
    return neighbours.select(
        "query_id", "rank", "vec_id", (-col("distance")).try_cast("long").alias("score")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    return apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"),
        create_rule_table(spark, recipe.URL_RULES),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of the token ids and the decoded bytes."""
    encoded = byte_bpe.encode(
        read_corpus_table(spark, sf_dir, "documents"),
        recipe.load_vocabulary(),
        round_trip=True,
    )
    return byte_bpe.with_checksums(encoded).drop("token_ids")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's license family mentions, detected licenses and best similarity score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, and flag those held out from training."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scores = quality_classifier.score(docs, recipe.train_quality_model(docs, labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted
    )


def _floor(x: Column) -> Column:
    """Round down, returning a double. Spark's built-in ``floor`` would convert NaN and infinities to finite values."""
    return rint(x) - (rint(x) > x).cast("double")

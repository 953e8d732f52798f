"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, resample and tokenize.

Each stage takes a session, the previous stage's documents and the corpus directory. All stages but the last preserve
the ``documents`` schema. `run` materializes each result in the shared workspace before the next stage reads it.

Null text is treated as empty but stays null. Extra columns pass through unchanged, regardless of name. The second
stage removes duplicate rows unless their id is null. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spate.llm import byte_bpe, mixing, quality_classifier, recipe, secrets
from spate.llm.jaccard.join import drop_near_duplicates
from spate.llm.tables import read_corpus_table
from spate.workspace import materialize


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as text is copied several times in transfer to Python."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, "4m"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and return the documents it accepts."""
    _limit_arrow_batch_size(spark)
    weights = recipe.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality_classifier.filter_by_score(docs, weights)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in all documents, except for widely copied example values."""
    return secrets.redact(
        docs, recipe.find_corpus_secrets(docs), length_column="n_chars"
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each language has its target share of the word count."""
    return mixing.resample(
        docs,
        recipe.fit_language_mixture(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with checksums of the ids and of the decoded bytes."""
    _limit_arrow_batch_size(spark)
    return byte_bpe.with_checksums(
        byte_bpe.encode(docs, recipe.load_vocabulary(), round_trip=True)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact_secrets),
    ("mixing", mix_languages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

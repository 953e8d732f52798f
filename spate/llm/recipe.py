"""Corpus-specific configuration of the generic operators, shared by the queries and the pipeline."""

import os

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from spate.llm import quality_classifier
from spate.llm.byte_bpe import Vocabulary
from spate.llm.domains import fit_domains
from spate.llm.mixing import Mixture, fit_mixture
from spate.llm.secrets import find_secrets

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

# URL rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test split (one third of ids)."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train the quality classifier, excluding held-out labels, and return its weights."""
    return quality_classifier.train(docs, labels.filter(~is_held_out()))


def find_corpus_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in the corpus, using ``source`` as the owner and ``lang`` as the repository."""
    return find_secrets(docs, owner=col("source"), repository=col("lang"))


def fit_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates to `LANGUAGE_WEIGHTS`. The ``lang`` column is only trusted for labelled documents."""
    labelled = docs.select("doc_id", col("lang").alias("domain")).join(
        labels.select("doc_id"), "doc_id", "semi"
    )
    return fit_mixture(
        docs, fit_domains(docs, labelled, list(LANGUAGE_WEIGHTS)), LANGUAGE_WEIGHTS
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,256-token byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )

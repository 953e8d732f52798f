"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from spate.llm.columns import uniform, text_or_empty
from spate.operators.ranking import first_per_key
from spate.workspace import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Null ids and null labels are dropped. Rows are deduplicated by id, keeping the smallest label and text. Sampling
    uses only the ids, so only the sampled texts are shuffled.
    """
    labelled = labels.select("doc_id", col(label_col).alias("label")).dropna()
    labelled = (
        labelled.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    labelled = materialize(labelled, "labelled")
    sample_key = uniform("doc_id")
    candidates = labelled.filter(sample_key * labelled.count() < 2 * max_rows + 100)
    sampled = broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_rows))
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled, "doc_id"
    )
    return first_per_key(examples, ["doc_id"], ["text"])

"""Pipeline from raw documents to packed training sequences. Each stage writes Parquet, which the next stage reads.

Every stage except the last returns the columns of ``documents`` and drops any others, regardless of name. Every stage
processes texts without truncation, preserves nulls in the other columns, and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gridcrest.llm import decontamination, jaccard, packing, pii, quality
from gridcrest.llm.corpus import Workspace, stored
from gridcrest.llm.queries import DOCUMENT_LIMITS, read_corpus

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule.

    Null and empty texts fail. Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs.select(DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% Jaccard threshold on five-word shingles.

    The document with the smallest id is kept; null ids sort last, and a hash breaks ties. Duplicate rows are reduced
    to one. Null and blank texts are not clustered, so they are all kept.
    """
    return jaccard.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS),
        jaccard.SimilarityConfig(shingle_words=5, percent=80),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are either all kept or all
    dropped.
    """
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars``.

    No rows are dropped or merged. A null text stays null and gets a null ``n_chars``.
    """
    redacted_df = pii.redact(docs.select(DOCUMENT_COLUMNS))
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1,024-token sequences, returning one row per chunk with its ids.

    A null or empty text yields only the end token. Duplicate rows are packed separately, and the smaller id breaks
    ties.
    """
    return packing.pack_documents(
        docs, packing.get_default_tokenizer_path(), DOCUMENT_LIMITS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output remains in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace() as workspace:
        for stage in intermediate_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))

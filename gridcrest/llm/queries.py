"""Named queries that apply each corpus operator to a full table from a directory of Parquet inputs."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gridcrest.functions.literals import literals
from gridcrest.llm import (
    copies,
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    pii,
    quality,
    repeats,
    wrappers,
)

# Plain text can be split at any token, so gaps of 8 or more tokens are filled by splitting a document.
DOCUMENT_LIMITS = packing.Limits(tokens=1024, segments=64, loss_tokens=1024, top_up=8)

# An exchange is split only if it is too large on its own. The other limits balance the loss across sequences.
EXCHANGE_LIMITS = packing.Limits(tokens=2048, segments=8, loss_tokens=1536)

# Baseline findings are reported separately, so metrics stay comparable as templates and recognizers are added.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
BASE_KINDS = ("email", "ip", "card", "phone")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table, such as ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text)
    or ``pages`` (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sql_definition(name: str) -> str:
    """Read the DuckDB statement in ``sql/`` that defines the expected result of the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out to measure accuracy on unseen text."""
    docs = read_corpus(spark, data_dir)
    held_out = "crc32(string(doc_id)) % 3 <=> 1"
    model = language.fit(docs.filter(f"NOT {held_out}"))
    return language.predict(docs, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return decontamination.find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    return quality.assess_quality(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 90% Jaccard similarity threshold on 3-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=3, percent=90)
    return jaccard.find_near_duplicates(
        read_corpus(spark, data_dir), config, count_links=False
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_corpus(spark, data_dir),
        packing.get_default_tokenizer_path(),
        DOCUMENT_LIMITS,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each assistant turn in ``conversations`` with its prompt. Only assistant tokens contribute to the loss."""
    examples = packing.extract_exchanges(read_corpus(spark, data_dir, "conversations"))
    return packing.pack_documents(
        examples, packing.get_default_tokenizer_path(), EXCHANGE_LIMITS, prompt="prompt"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, plus the count and positions of its ``BASE_PHRASES`` matches."""
    base_matches = (
        f"filter(matches, match -> match.phrase IN ({literals(BASE_PHRASES)})) AS base"
    )
    scanned = licenses.detect_licenses(read_corpus(spark, data_dir)).selectExpr(
        "*", base_matches
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using wrappers learned from the same pages."""
    texts = wrappers.extract_text(read_corpus(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "found_by"
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents and return removal counts and a hash of what remains."""
    return repeats.remove_repeats(
        read_corpus(spark, data_dir), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every maximal repeated passage of at least 250 bytes, with all its positions."""
    return repeats.find_repeat_series(read_corpus(spark, data_dir), min_length=250)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the ``BASE_KINDS`` spans."""
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return pii.find_spans(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind IN ({literals(BASE_KINDS)}))')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return copies.find_exact_duplicates(read_corpus(spark, data_dir))

"""Test that every corpus job with a shuffle returns the same rows when shuffle output is lost and recomputed."""

import pytest

import corpus_pipeline
from gridcrest.llm import corpus, queries, spelling
from tests.failures import losing_shuffle_output
from tests.support import assert_same_rows, collect_dicts, settings


def unique_documents(spark, data_dir):
    return corpus_pipeline.drop_near_duplicates(
        spark, queries.read_corpus(spark, data_dir), data_dir
    )


def spelling_variants(spark, data_dir):
    return spelling.group_variants(
        spelling.extract_words(queries.read_corpus(spark, data_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.document_languages,
        queries.benchmark_leaks,
        unique_documents,
        queries.license_notices,
        queries.page_texts,
        queries.repeat_removals,
        queries.exact_copies,
        spelling_variants,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, job, monkeypatch
):
    expected = collect_dicts(job(spark, sample_dir))
    monkeypatch.setattr(corpus, "HOT_ROWS", 1)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), losing_shuffle_output(spark) as lost_shuffle_ids:
        actual = collect_dicts(job(spark, sample_dir))
    assert lost_shuffle_ids
    assert_same_rows(actual, expected)

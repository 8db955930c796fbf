"""Test the corpus pipeline end to end on synthetic documents, and the behaviour shared by all operators."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridcrest.llm import corpus, packing, queries
from gridcrest.sources import filesystem
from tests.llm.texts import (
    apply_random_edits,
    generate_text,
    with_edge_cases,
    write_corpus,
)
from tests.support import group_by_key, collect_dicts, collect_tuples

QUERIES = [
    queries.document_languages,
    queries.benchmark_leaks,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.license_notices,
    queries.page_texts,
    queries.repeat_removals,
    queries.personal_data,
    queries.exact_copies,
    corpus_pipeline.run,
]


def test_packed_token_ids_reflect_every_stage(spark, tmp_path):
    clean_text = generate_text(1, 300)
    long_text = generate_text(2, 60_000)
    benchmark_text = generate_text(3, 20)
    email_body = generate_text(4, 80)
    rejected_texts = [
        apply_random_edits(clean_text, 1, 2),
        clean_text,
        f"{generate_text(5, 90)} {benchmark_text}",
        "buy now " * 60,
    ]
    texts = [
        clean_text,
        *rejected_texts,
        f"{email_body} a@example.org",
        long_text,
        f"{generate_text(6, 90)} Who wrote it?",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=with_edge_cases(texts),
        benchmark=[(1, benchmark_text), (2, "who wrote it")],
    )
    tokenizer = Tokenizer.from_file(str(packing.get_default_tokenizer_path()))
    token_ids_by_doc = {
        doc_id: np.frombuffer(
            b"".join(ids for _, ids in collect_tuples(chunks, "start", "ids")), "<u4"
        )[:-1].tolist()
        for doc_id, chunks in group_by_key(
            collect_dicts(corpus_pipeline.run(spark, data_dir)), "doc_id"
        ).items()
    }
    decoded = {
        doc_id: tokenizer.decode(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    assert decoded == {0: clean_text, 5: f"{email_body} [EMAIL]", 6: long_text}


@pytest.mark.parametrize(
    "stage, n_kept",
    list(zip([stage for _, stage in corpus_pipeline.STAGES], [5, 12, 15, 15])),
)
def test_filter_stage_handles_edge_cases_and_returns_document_columns(
    spark, tmp_path, stage, n_kept
):
    data_dir = write_corpus(
        tmp_path,
        documents=with_edge_cases([generate_text(1, 60), generate_text(2, 60)]),
        benchmark=[(None, None)],
    )
    filtered_df = stage(spark, queries.read_corpus(spark, data_dir), data_dir)
    assert (
        filtered_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        and len(collect_dicts(filtered_df)) == n_kept
    )


@pytest.mark.parametrize("function", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, function):
    assert collect_dicts(function(spark, write_corpus(tmp_path))) == []


def test_hot_key_join_avoids_skew_and_workspace_is_cleaned_up(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(40_000).selectExpr("IF(id % 100 = 0, id, 1) AS key")
    with corpus.Workspace() as workspace:
        lookup_df = workspace.table(facts_df.groupBy("key").count())
        joined_df = corpus.hot_key_join(facts_df, lookup_df, ["key"], "count")
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        ]
        files = lookup_df.inputFiles()
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
    assert not any(filesystem.exists(spark, file) for file in files)

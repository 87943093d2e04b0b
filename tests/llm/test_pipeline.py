"""Tests for the pipeline stages on synthetic documents, and the queries on the sample tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from ballast.llm import queries
from ballast.sources.tables import read_table, store, table_path
from tests.llm.support import prose, with_conflicting_columns
from tests.support import table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_tables(spark, data_dir, rows, labels) -> str:
    with_conflicting_columns(table(spark, SCHEMA, rows)).write.parquet(
        table_path(str(data_dir), "documents")
    )
    table(spark, "doc_id BIGINT, quality INT, toxic INT", labels).write.parquet(
        table_path(str(data_dir), "labels")
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {i: prose(i, 80 + i) for i in range(60)}
    texts |= {i: prose(i, 90).replace(" ", "$$ ") for i in range(60, 70)}
    # The token is a fake credential used only for this test.
    texts |= {
        70: None,
        71: "",
        72: "too short",
        73: texts[3].upper(),
        74: f'{prose(74, 70)} token = "madeup123"',
    }
    texts |= {75: prose(75, 5000), None: prose(76, 70)}
    rows = [
        (i, text, None, ("a", "b", None)[(i or 0) % 3], len(text or ""))
        for i, text in texts.items()
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*rows, rows[5]],
        [(i, int(i < 60), None) for i in range(30, 66)],
    )

    docs = read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = store(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        assert name == "sequence_packing" or result.dtypes == docs.dtypes
        docs, results[name] = result, result.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in results.items()}

    assert ids["quality_rules"] == Counter([*range(60), 5, 73, 74, 75, None])
    assert (
        ids["simhash_near_dedup"]
        == ids["secret_scan"]
        == Counter([*range(60), 74, 75, None])
    )
    redacted = {
        row.doc_id: row.text
        for row in results["secret_scan"]
        if row.text != texts[row.doc_id]
    }
    assert redacted == {74: f'{prose(74, 70)} token = "[REDACTED]"'}
    assert all(row.n_chars == len(row.text) for row in results["secret_scan"])
    assert set(ids["source_mix"].values()) == {1, 2} and set(ids["source_mix"]) <= set(
        ids["secret_scan"]
    )
    assert (
        Counter(row.doc_id for row in results["sequence_packing"] if row.piece == 0)
        == ids["source_mix"]
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_good_documents, [3, 3]),
        (corpus_pipeline.keep_one_of_each_group, [1, 3]),
        (corpus_pipeline.hide_secrets, [1, 2, 3, 3, None]),
        (corpus_pipeline.mix_to_weights, [3, 3, 3, 3]),
        (corpus_pipeline.pack_into_sequences, [1, 2, 3, 3, None]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, stage, ids):
    rows = [
        (1, None, "en", "a", 0),
        (2, "", None, None, None),
        *[(3, prose(3, 60), None, None, None)] * 2,
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, (None,) * 5], [(None, None, None), (1, None, None)]
    )
    result = stage(spark, read_table(spark, data_dir, "documents"), data_dir)
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.source_mix,
            "size bigint, source_size bigint, target double, taken bigint",
        ),
        (
            queries.quality_rules,
            "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, kept boolean",
        ),
        (
            queries.suffix_array_dedup,
            "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        ),
        (
            queries.sequence_packing,
            "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
        ),
        (
            queries.secret_scan,
            "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
        ),
        (queries.simhash_groups, "fingerprint string, component_id bigint"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_results_include_every_document(spark, small_dir, query, columns):
    result = query(spark, small_dir)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(
        f"doc_id bigint, {columns}"
    )
    docs = read_table(spark, small_dir, "documents")
    assert {row.doc_id for row in result.collect()} == {
        row.doc_id for row in docs.collect()
    }


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    def compute_accuracy(result, label_table, prediction_col, label_col):
        joined = result.filter("held_out").join(
            read_table(spark, medium_dir, label_table), "doc_id"
        )
        return joined.agg(
            avg((col(prediction_col) == col(label_col)).cast("int"))
        ).first()[0]

    assert (
        compute_accuracy(
            queries.language_id(spark, medium_dir), "documents", "lang_pred", "lang"
        )
        >= 0.98
    )
    assert (
        compute_accuracy(
            queries.toxicity_scores(spark, medium_dir), "labels", "predicted", "toxic"
        )
        >= 0.95
    )


def test_main_text_and_neighbour_queries_on_sample_tables(spark, small_dir):
    pages = queries.html_main_text(spark, small_dir).collect()
    assert len(pages) == read_table(spark, small_dir, "pages").count()
    assert all(
        0 < row.n_chars == len(row.text) and "©" not in row.text for row in pages
    )
    ranks = Counter(
        row.rank for row in queries.graph_neighbours(spark, small_dir).collect()
    )
    n_queries = (
        read_table(spark, small_dir, "embeddings").filter("vec_id % 20 = 0").count()
    )
    assert ranks == dict.fromkeys(range(1, 21), n_queries)

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ballast.llm import frames, joins
from ballast.llm.components import connected_components
from ballast.llm.joins import lookup_join
from ballast.llm.mixing import mix_sources
from ballast.llm.simhash import find_near_duplicates
from ballast.llm.site_templates import extract_main_text
from tests.llm.support import collect_by_id, documents, prose
from tests.support import table


@pytest.fixture
def as_if_crowded(monkeypatch):
    """Treat every table as too large to broadcast, and salt any key with more than five rows."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 5)


@pytest.fixture
def as_shuffled(spark):
    """Disable AQE and automatic broadcast joins so that join output keeps its shuffle partitioning."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_join_results(spark, as_if_crowded, how):
    keys = ["hot"] * 40 + [None] * 20 + ["unknown"] * 9 + ["rare", "stray"]
    df = table(spark, "key STRING", [(key,) for key in keys]).repartition(6)
    values = {"hot": 1, "rare": 2, "unused": 3}
    joined = lookup_join(
        df, table(spark, "key STRING, value INT", values.items()), ["key"], how
    )
    expected = [
        (key, values.get(key)) for key in keys if key in values or how == "left"
    ]
    assert Counter(map(tuple, joined.collect())) == Counter(expected)


def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, as_if_crowded, as_shuffled
):
    df = spark.range(0, 320, 1, 16).select((col("id") / 1000).cast("int").alias("key"))
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 320 and max(partition_sizes.values()) <= 160


def test_empty_input(spark):
    df = table(spark, "key STRING", [])
    assert (
        lookup_join(
            df, table(spark, "key STRING, value INT", [("a", 1)]), ["key"]
        ).collect()
        == []
    )


def test_hub_propagates_root_to_all_neighbours(spark, as_if_crowded):
    edges = table(
        spark,
        "a LONG, b LONG",
        [(5, 1), *((node, 5) for node in range(10, 40)), (51, 50)],
    )
    roots = dict(connected_components(edges).collect())
    assert roots == {5: 1, 51: 50} | dict.fromkeys(range(10, 40), 1)


def test_hub_with_largest_id_connects_all_neighbours(spark, as_if_crowded):
    edges = table(spark, "a LONG, b LONG", [(node, 99) for node in range(10, 40)])
    assert dict(connected_components(edges).collect()) == dict.fromkeys(
        [*range(11, 40), 99], 10
    )


def test_large_duplicate_group_keeps_all_members(spark, as_if_crowded):
    docs = documents(
        spark,
        [(doc_id, prose(1 if doc_id < 30 else doc_id, 60)) for doc_id in range(34)],
    )
    groups = find_near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups)) == [
        (doc_id, 0 if doc_id < 30 else doc_id) for doc_id in range(34)
    ]


def test_skewed_null_source_reaches_target_size(spark, as_if_crowded):
    rows = [
        (doc_id, prose(doc_id, 10), None if doc_id < 30 else "small")
        for doc_id in range(40)
    ]
    docs = table(spark, "doc_id BIGINT, text STRING, source STRING", rows).repartition(
        3
    )
    taken_by_source = (
        mix_sources(docs, {None: 5, "small": 3}).groupBy("source").agg(F.sum("taken"))
    )
    assert dict(taken_by_source.collect()) == {None: 250, "small": 150}


def test_removes_template_from_every_page_of_skewed_host(spark, as_if_crowded):
    def make_page(page_id: int) -> str:
        return f"<body><div><p>Every page says this</p></div><div><p>{prose(page_id, 30)}</p></div></body>"

    rows = [
        (page_id, f"https://hot.example/{page_id}", make_page(page_id))
        for page_id in range(20)
    ]
    pages = table(
        spark, "page_id BIGINT, url STRING, html STRING", [*rows, (20, None, None)]
    ).repartition(3)
    texts = {
        page_id: row.text
        for page_id, row in collect_by_id(extract_main_text(pages), "page_id").items()
    }
    assert texts == {page_id: prose(page_id, 30) for page_id in range(20)} | {20: ""}

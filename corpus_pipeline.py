"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All but the last stage preserve their input columns.
Extra columns pass through regardless of name, texts are never truncated, and empty input produces
empty output. Each stage documents how it handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballast.llm.credentials import redact_secrets
from ballast.llm.mixing import apply_mix
from ballast.llm.quality import filter_quality, fit_quality_rules
from ballast.llm.queries import mix_documents, pack_documents
from ballast.llm.simhash import drop_near_duplicates
from ballast.sources.tables import read_spread_table, read_table, store
from ballast.sources.workspace import make_unique_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or the rules learned from ``labels``.

    Null and empty texts are dropped. Other nulls are ignored, and duplicate rows are all kept or all dropped.
    """
    return filter_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by a SimHash distance of at most 3 bits, keeping each cluster's smallest id.

    Null and empty texts count as duplicates of each other, as do identical rows. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted texts.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    return redact_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source reaches its target share of words.

    A null source counts as its own source. Null and empty texts are dropped, and duplicate rows are sampled together.
    """
    return apply_mix(docs, mix_documents(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence; documents upsampled by the mix are packed twice.

    A null or empty text becomes a single end token. Only the id and text columns are read.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_to_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored under ``spark.checkpoint.dir``."""
    output_dir = make_unique_path(spark, "corpus")
    docs = read_spread_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

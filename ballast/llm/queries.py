"""Queries that run each corpus operator with its production settings on a data directory.

Every query takes ``(spark, data_dir)``, processes a full table and returns a compact per-row summary.
Call the operators directly to get the texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    sha2,
    size,
    transform,
)

from ballast.llm.credentials import BASE_SECRET_KINDS, scan_secrets
from ballast.llm.filter_audit import ExactDuplicateFilter, audit_filters
from ballast.llm.frames import small_batches, words
from ballast.llm.infilling import fill_in_middle, restore_text
from ballast.llm.language import fit_language_model, identify_language
from ballast.llm.mixing import mix_sources
from ballast.llm.neighbours import build_index, find_nearest_neighbours
from ballast.llm.packing import pack_pieces, tokenize_pieces
from ballast.llm.quality import fit_quality_rules, evaluate_quality
from ballast.llm.simhash import find_near_duplicates
from ballast.llm.site_templates import extract_main_text
from ballast.llm.suffix_dedup import remove_repeated_passages
from ballast.llm.toxicity import fit_toxicity_model, score_toxicity
from ballast.sources.tables import read_spread_table, read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the size of the corpus."""
    mix = mix_documents(read_spread_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_spread_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), span=50
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return pack_documents(read_spread_table(spark, data_dir, "documents"))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing the site template and other boilerplate."""
    pages = extract_main_text(read_spread_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest."""
    docs = read_spread_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, counts and a digest of high-confidence secrets, plus the spans of all secrets."""
    scanned = scan_secrets(read_spread_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_SECRET_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the labels and holding out the rest."""
    docs = read_spread_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its component, linking at Hamming distance <= 3."""
    components = find_near_duplicates(
        read_spread_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the output and restored text."""
    docs = read_spread_table(spark, data_dir, "documents")
    return fill_in_middle(
        docs, percent=50, spm_percent=80, unit="word", seed=42
    ).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents removed per source by every permutation of five filters.

    The filters reject short texts (A), repetition (B), excessive uppercase (C), symbols (D) and exact
    duplicates (E).
    """
    text = coalesce("text", lit(""))
    n_words, n_distinct = (
        size(array).cast("long") for array in (words(text), array_distinct(words(text)))
    )
    filters = {
        "A": n_words < 50,
        "B": 100 * n_distinct < 65 * n_words,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 5 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": ExactDuplicateFilter(),
    }
    loss_conditions = {
        "good_lost": col("quality") == 1,
        "toxic_lost": col("toxic") == 1,
    }
    docs = read_spread_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return audit_filters(docs, filters, labels, loss_conditions).drop("filter")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Build the production mix: cyclic source weights 3, 1, 2, a 150% word budget and at most two copies each."""
    return mix_sources(docs, (3, 1, 2), budget=1.5, max_copies=2)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production settings, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_pieces(docs, path, max_length=4096, end_id=1)
    with small_batches(docs.sparkSession):
        return pack_pieces(
            pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_length=4096
        )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold

"""Main text extraction from web pages by site template removal.

A site's template is whatever recurs across many of its pages, regardless of markup. It can recur as
identical content (such as a menu) or only as the same layout position (such as an advert). The first scan
computes a content hash and a shape hash for every block's subtree, and Spark counts the hashes per host.
The second scan removes the recurring subtrees. Markup heuristics then filter the remainder, which is the
entire page for hosts with too few pages to detect a template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from ballast.llm import frames
from ballast.llm.frames import with_computed_columns
from ballast.llm.joins import lookup_join
from ballast.llm.page_layout import PageLayout, SubtreeHashes
from ballast.sources.workspace import materialize, materialize_with_aggregates

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)


def detect_site_templates(
    pages: DataFrame,
    *,
    min_pages: int = 4,
    min_share_in_article: float = 0.9,
    use_markup: bool = True,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per ``host`` and template ``subtree`` hash, with its ``kind`` and ``n_pages``.

    A ``content`` hash is part of the template if it appears outside the article on at least ``min_pages``
    of the host's pages. If it appears inside the article, it must also do so on ``min_share_in_article``
    of the pages, because authors reuse their own text. A ``shape`` hash must appear outside the article
    on at least ``min_pages`` pages, and at least twice as often as inside it. Exact and near-duplicate
    pages count once, so they never cause an article to be classified as template.
    """
    hashed = _with_subtree_hashes(
        pages.select(_host(url_col), col(html_col).alias("html")), use_markup
    )
    # Deduplicate pages with min() so that the result does not depend on partitioning.
    deduplicated = hashed.groupBy("host", "identity").agg(
        F.min(array(*SubtreeHashes._fields)).alias("hashes")
    )
    # Append a group with one sentinel per page, so that the same aggregation also counts pages per host.
    groups = posexplode(array_append("hashes", array(lit(0).cast("long")))).alias(
        "group", "subtrees"
    )
    occurrences = deduplicated.select("host", groups).select(
        "host", "group", explode("subtrees").alias("subtree")
    )
    count_cols = (*SubtreeHashes._fields, "of_host")
    counts = occurrences.groupBy("host", "subtree").agg(
        *(
            count_if(col("group") == group).alias(name)
            for group, name in enumerate(count_cols)
        )
    )
    counts = counts.withColumn(
        "n_pages", expr("content_beside + content_within + shapes_beside + of_host")
    )
    is_host_total = col("of_host") > 0
    counts, aggregates = materialize_with_aggregates(
        counts.filter(col("n_pages") >= min_pages),
        n_values=F.sum(when(is_host_total, length("host"))),
    )
    host_totals = counts.filter(is_host_total).select("host", "of_host")
    recurring = counts.filter(~is_host_total).drop("of_host")
    n_in_article = col("content_within")
    return (
        lookup_join(
            recurring, host_totals, ["host"], n_values=aggregates["n_values"] or 0
        )
        .filter("shapes_beside >= 2 * shapes_within")
        .filter(
            (n_in_article == 0)
            | (n_in_article >= min_share_in_article * col("of_host"))
        )
        .selectExpr(
            "host",
            "subtree",
            "IF(shapes_beside > 0, 'shape', 'content') AS kind",
            "n_pages",
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    use_markup: bool = True,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``. ``templates`` defaults to :func:`detect_site_templates` on ``pages``.

    After template removal, ``use_markup`` also removes boilerplate identified by tags, roles and names,
    and everything outside the page's articles or ``<main>``. Character references are decoded, and
    whitespace and block boundaries collapse to single spaces. Null or empty pages give an empty string,
    and long pages are never truncated. If several blocks tie as the article, the first is used. Pages
    without a host have no template. Duplicate rows get the same text, and empty input returns no rows.
    Input columns are preserved, except that an existing ``text`` column is replaced.
    """
    if templates is None:
        templates = detect_site_templates(
            pages, use_markup=use_markup, url_col=url_col, html_col=html_col
        )
    template_hashes, aggregates = materialize_with_aggregates(
        templates.select("subtree"), n_values=count("*")
    )
    nested = pages.select(struct("*").alias("row"), _host(url_col))
    html, broadcast_hashes, input_cols = col("row")[html_col], None, [col("host")]
    if aggregates["n_values"] <= frames.MAX_BROADCAST_VALUES:
        broadcast_hashes = _SortedHashes(
            np.sort(template_hashes.toArrow()["subtree"].to_numpy())
        )
    else:
        nested = _with_template_subtrees(nested, html, template_hashes, use_markup)
        input_cols = [*input_cols, col("subtrees")]

    def extract_batch(
        html_batch: pa.Array, hosts: pa.Array, subtrees: pa.Array | None = None
    ) -> list[list[str]]:
        page_templates = (
            [broadcast_hashes] * len(hosts)
            if subtrees is None
            else [frozenset(hashes or ()) for hashes in subtrees.to_pylist()]
        )
        return [
            [
                page.main_text(template)
                for page, template in zip(
                    _parse_layouts(html_batch, hosts, use_markup), page_templates
                )
            ]
        ]

    passthrough_cols = (
        col("row")[name].alias(name) for name in pages.columns if name.lower() != "text"
    )
    return with_computed_columns(
        nested, "text STRING", extract_batch, html, *input_cols
    ).select(*passthrough_cols, "text")


@dataclass(frozen=True)
class _SortedHashes:
    values: np.ndarray

    def __contains__(self, value: int) -> bool:
        idx = self.values.searchsorted(value)
        return idx < len(self.values) and self.values[idx] == value


def _with_template_subtrees(
    pages: DataFrame, html: Column, template_hashes: DataFrame, use_markup: bool
) -> DataFrame:
    """Add ``subtrees``, the page's hashes that match a template. Hashes are collected per page, never per host."""
    keyed = pages.withColumn("page", xxhash64("host", html))
    hashed = _with_subtree_hashes(
        keyed.select("page", "host", html.alias("html")), use_markup
    )
    page_hashes = materialize(
        hashed.select("page", concat(*SubtreeHashes._fields).alias("subtrees"))
    )
    matched = lookup_join(
        page_hashes.select("page", explode("subtrees").alias("subtree")),
        template_hashes,
        ["subtree"],
    )
    return lookup_join(
        keyed,
        matched.groupBy("page").agg(collect_set("subtree").alias("subtrees")),
        ["page"],
        "left",
    )


def _host(url_col: str) -> Column:
    return coalesce(lower(regexp_extract(url_col, _HOST_PATTERN, 1)), lit("")).alias(
        "host"
    )


def _with_subtree_hashes(pages: DataFrame, use_markup: bool) -> DataFrame:
    def hash_pages(html_batch: pa.Array, hosts: pa.Array) -> Iterator[tuple]:
        return zip(
            *(
                (page.identity(), *page.subtrees())
                for page in _parse_layouts(html_batch, hosts, use_markup)
            )
        )

    schema = ", ".join(
        ["identity LONG", *(f"{name} ARRAY<LONG>" for name in SubtreeHashes._fields)]
    )
    return with_computed_columns(
        pages.filter("host != ''"), schema, hash_pages, col("html"), col("host")
    )


def _parse_layouts(
    html_batch: pa.Array, hosts: pa.Array, use_markup: bool
) -> Iterator[PageLayout]:
    return (
        PageLayout(html, host, use_markup)
        for html, host in zip(html_batch.to_pylist(), hosts.to_pylist())
    )

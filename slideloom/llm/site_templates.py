"""Extract the main text of web pages by removing each site's recurring boilerplate.

The first pass hashes every element subtree of every page and counts how many pages of the same host contain it. Counts
are grouped by subtree, never by host alone, so large hosts do not cause skew. The second pass removes the recurring
subtrees. Pages are parsed twice rather than materialised, and are not shuffled as long as the recurring subtrees are
few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slideloom.llm.batches import map_slices, sanitize_text
from slideloom.llm.html_tree import Page
from slideloom.llm.main_text import extract_article_blocks
from slideloom.runtime import materialise

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Sentinel key added to every page, so that the subtree aggregation also yields each host's page count.
_ALL_PAGES_KEY = -1
# Pages are near-duplicates if their longest blocks, covering this fraction of their text, are identical.
_ARTICLE_HASH_COVERAGE = 0.8


@dataclass(frozen=True)
class TemplateConfig:
    """Template detection thresholds.

    A subtree is part of the template if it occurs on at least `min_pages` pages of a host, regardless of the host's
    size. Inside an article, it must occur on an `article_share` fraction of the host's pages. Duplicate and
    near-duplicate pages count once, and shares are smoothed by adding two to the host's page count, so that small
    samples carry less weight. Up to `max_broadcast` recurring subtrees (16 bytes each) are broadcast; above that they
    are joined to their pages, with the same result.
    """

    min_pages: int = 3
    article_share: float = 0.8
    max_broadcast: int = 1 << 21


def extract_main_text(
    pages: DataFrame, settings: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Extract the main text from each row's `html`.

    Returns `page_id`, `url`, `text`, `n_chars` (its length in code points) and `n_template_chars` (characters removed).
    The text is the article without the site's template, menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Character references are decoded, whitespace is collapsed to single spaces,
    and blocks are joined with a space in document order.

    Null HTML gives an empty text, and malformed markup is parsed on a best-effort basis. Long pages are processed in
    full, in linear time and memory. If several containers have the same amount of text, the first is the article. A
    page whose URL is null or has no host has no template and is cleaned using its markup alone. Rows with null or
    duplicate ids each get an output row. Other columns are ignored, and empty input gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1))
    site = F.when(host != "", F.shiftrightunsigned(F.xxhash64(host), 1)).alias("site")
    site_pages = pages.select("page_id", "url", site, sanitize_text("html"))
    keyed_pages = site_pages.withColumn(
        "page_key", F.xxhash64("page_id", "site", "html")
    )
    subtrees = materialise(_list_subtrees(keyed_pages.filter("site IS NOT NULL")))
    recurring = materialise(_find_recurring_subtrees(subtrees, settings))
    if recurring.count() <= settings.max_broadcast:
        cleaned = _clean_by_broadcast(site_pages, recurring, settings.article_share)
    else:
        cleaned = _clean_by_join(
            keyed_pages, subtrees, recurring, settings.article_share
        )
    return cleaned.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_chars",
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    for html, site in zip(
        batch["html"].to_pylist(), batch["site"].to_pylist(), strict=True
    ):
        yield Page(html, site or 0)


def _list_subtrees(pages: DataFrame) -> DataFrame:
    """Return each page's subtree `keys` and an `article` hash of its longest blocks, extracted using markup alone."""

    def hash_pages(batch: pa.RecordBatch) -> dict:
        article_hashes, keys = [], []
        for page in _parse_pages(batch):
            blocks = sorted(
                extract_article_blocks(page, {}, 1.0)[0], key=len, reverse=True
            )
            offsets = np.cumsum([0, *map(len, blocks)])
            article_hashes.append(
                xxh3_64_intdigest(
                    " ".join(
                        blocks[
                            : offsets.searchsorted(_ARTICLE_HASH_COVERAGE * offsets[-1])
                        ]
                    ).encode()
                )
                >> 1
            )
            keys.append(
                list({element.key for element in page.elements if element.parts})
            )
        return {"article": article_hashes, "keys": keys}

    return map_slices(
        pages,
        hash_pages,
        "article long, keys array<long>",
        keep=["page_key", "site"],
        sized_by="html",
    )


def _find_recurring_subtrees(
    subtrees: DataFrame, settings: TemplateConfig
) -> DataFrame:
    """Return each recurring subtree's host-specific `key` and the `share` of that host's pages that contain it."""
    occurrences = subtrees.select(
        "site",
        "article",
        F.explode(F.array_append("keys", _ALL_PAGES_KEY)).alias("key"),
    )
    page_counts = occurrences.groupBy("site", "key").agg(
        F.count_distinct("article").alias("n_pages")
    )
    frequent_keys = materialise(
        page_counts.filter(F.col("n_pages") >= settings.min_pages)
    )
    host_totals = frequent_keys.filter(F.col("key") == _ALL_PAGES_KEY).selectExpr(
        "site", "n_pages AS host_pages"
    )
    with_totals = frequent_keys.filter(F.col("key") != _ALL_PAGES_KEY).join(
        host_totals, "site"
    )
    return with_totals.selectExpr("key", "n_pages / (host_pages + 2) AS share")


def _clean_by_broadcast(
    pages: DataFrame, recurring: DataFrame, article_share: float
) -> DataFrame:
    table = recurring.toArrow().sort_by("key")
    # Append a max-value sentinel so that the binary search never returns an out-of-bounds index.
    lookup_arrays = np.append(table["key"], np.iinfo(np.int64).max), np.append(
        table["share"], 0.0
    )
    broadcast_lookup = pages.sparkSession.sparkContext.broadcast(lookup_arrays)

    def parse_with_shares(batch: pa.RecordBatch) -> Iterator[tuple[Page, dict]]:
        recurring_keys, shares = broadcast_lookup.value
        for page in _parse_pages(batch):
            keys = np.array([element.key for element in page.elements])
            indices = np.searchsorted(recurring_keys, keys)
            indices = indices[recurring_keys[indices] == keys]
            yield page, dict(
                zip(
                    recurring_keys[indices].tolist(),
                    shares[indices].tolist(),
                    strict=True,
                )
            )

    return _clean_pages(pages, parse_with_shares, article_share)


def _clean_by_join(
    pages: DataFrame, subtrees: DataFrame, recurring: DataFrame, article_share: float
) -> DataFrame:
    occurrences = subtrees.select("page_key", F.explode("keys").alias("key")).join(
        recurring, "key"
    )
    shares_by_page = materialise(
        occurrences.groupBy("page_key").agg(
            F.collect_set(F.struct("key", "share")).alias("recurring")
        )
    )

    def parse_with_shares(batch: pa.RecordBatch) -> Iterator[tuple[Page, dict]]:
        for page, entries in zip(
            _parse_pages(batch), batch["recurring"].to_pylist(), strict=True
        ):
            yield page, {entry["key"]: entry["share"] for entry in entries or ()}

    return _clean_pages(
        pages.join(shares_by_page, "page_key", "left"), parse_with_shares, article_share
    )


def _clean_pages(
    pages: DataFrame,
    parse_with_shares: Callable[[pa.RecordBatch], Iterator],
    article_share: float,
) -> DataFrame:
    def clean_batch(batch: pa.RecordBatch) -> dict:
        results = [
            extract_article_blocks(page, shares, article_share)
            for page, shares in parse_with_shares(batch)
        ]
        return {
            "text": [" ".join(blocks) for blocks, _ in results],
            "n_template_chars": [n for _, n in results],
        }

    return map_slices(
        pages,
        clean_batch,
        "text string, n_template_chars long",
        keep=["page_id", "url"],
        sized_by="html",
    )

"""Main text extraction from web pages using per-host wrapper induction.

Pages are shuffled once, by host. Large hosts are salted into bounded shards that each infer a
wrapper from their own pages, so every page contributes and no task holds an entire large host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from earshot.llm.articles import extract_article_blocks, assign_roles
from earshot.llm.html_blocks import Block, parse_blocks
from earshot.llm.words import sanitize_text
from earshot.llm.wrappers import block_to_wrapper, infer_wrapper
from earshot.session import get_shuffle_partitions
from earshot.sources.workspace import broadcast_if_small, materialize

SHARD_PAGES = 512
SHARD_BYTES = 8 << 20
SHARDS_PER_TASK = 8
# Pages that differ in less than this fraction of their text are near-duplicates of one article.
# Their shared text is not boilerplate, so each page is extracted independently.
LEAST_VARIATION = 0.15

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the id, url and main ``text`` for each (``page_id``, ``url``, ``html``) in ``pages``.

    The text is the article's headline and blocks, one per line, without menus, notices, ads,
    comments or other site boilerplate. It is empty for null or empty pages and for pages with no
    article. A page whose url is null or has no host is treated as its own site. Duplicate rows are
    kept in the output but do not affect the wrapper, and ties between candidate bodies go to the
    first. Pages of any length and depth are parsed in full, and invalid character references become
    U+FFFD. Other columns are not read, and an empty input gives an empty result.
    """

    def extract_shard(shard: pa.Table) -> pa.Table:
        html_sources = shard["html"].to_pylist()
        text_by_source = {}
        for site in _parse_sites(shard["host"][0].as_py(), html_sources):
            text_by_source.update(zip(site, extract_site_texts(list(site.values()))))
        text_column = pa.array(
            [text_by_source[source] for source in html_sources], pa.string()
        )
        return shard.select(["page_id", "url"]).append_column("text", text_column)

    return _group_by_shard(pages).applyInArrow(
        extract_shard, "page_id bigint, url string, text string"
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return the distinct page count and ``wrapper`` expression per ``host`` and ``shard``."""

    def infer_shard_wrapper(shard: pa.Table) -> pa.Table:
        (site,) = _parse_sites(shard["host"][0].as_py(), shard["html"].to_pylist())
        wrapper = infer_wrapper(site.values()).expression()
        group_keys = shard.select(["host", "shard"])[:1]
        return group_keys.append_column("n_pages", [[len(site)]]).append_column(
            "wrapper", [[wrapper]]
        )

    schema = "host string, shard bigint, n_pages bigint, wrapper string"
    return _group_by_shard(pages.filter(col("url").rlike(_HOST))).applyInArrow(
        infer_shard_wrapper, schema
    )


def extract_site_texts(site_pages: list[Block]) -> list[str]:
    """Extract the main text from each parsed page of a single site."""
    roles = assign_roles(infer_wrapper(site_pages))
    if roles.content < LEAST_VARIATION * roles.n_chars:
        return [
            "\n".join(
                extract_article_blocks(page, assign_roles(block_to_wrapper(page)))
            )
            for page in site_pages
        ]
    return ["\n".join(extract_article_blocks(page, roles)) for page in site_pages]


def _group_by_shard(pages: DataFrame) -> GroupedData:
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        "url",
        sanitize_text("html").alias("html"),
        lower(regexp_extract(sanitize_text("url"), _HOST, 1)).alias("host"),
    )
    weighted_bytes = F.sum(
        greatest(octet_length("html"), lit(SHARD_BYTES // SHARD_PAGES))
    )
    host_loads = materialize(
        pages_with_host.groupBy("host").agg(
            (weighted_bytes / SHARD_BYTES).alias("load")
        )
    )
    large_hosts = host_loads.filter("load > 1").selectExpr(
        "host", "ceil(load) AS n_shards"
    )
    (n_tasks,) = host_loads.selectExpr(f"ceil(sum(load) / {SHARDS_PER_TASK})").first()
    shard = pmod(xxhash64("page_id", "url"), coalesce("n_shards", lit(1)))
    return (
        pages_with_host.join(broadcast_if_small(large_hosts), "host", "left")
        .select(*pages_with_host.columns, shard.alias("shard"))
        .repartition(
            max(n_tasks or 0, get_shuffle_partitions(pages.sparkSession)),
            "host",
            "shard",
        )
        .groupBy("host", "shard")
    )


def _parse_sites(host: str, html_sources: list[str]) -> Iterator[dict[str, Block]]:
    """Parse a shard's distinct pages in sorted order, as one site or, if hostless, one per page."""
    unique_sources = sorted(set(html_sources))
    for site_sources in [unique_sources] if host else zip(unique_sources):
        yield {source: parse_blocks(source) for source in site_sources}

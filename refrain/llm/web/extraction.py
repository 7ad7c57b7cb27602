"""Induce a wrapper (site template) per host from all its pages, and use it to extract each page's article."""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm import arrays
from refrain.llm.arrays import Batches
from refrain.llm.web.article import extract_article_blocks
from refrain.llm.web.dom import parse_html
from refrain.llm.web.wrappers import TEMPLATE_ARTICLES, TemplateNode, digest
from refrain.operators.groups import broadcast_if_small, get_text_size_stats
from refrain.storage import materialize

_WRAPPERS_SCHEMA = pa.schema([("host", pa.string()), ("wrapper", pa.string())])
_ARTICLES_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]
)

_HOSTS_IN_MEMORY = 256
_ROWS_PER_BATCH = 256
_MERGE_BUCKETS = 32


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return a ``(host, wrapper)`` row for each host with enough pages to infer a template.

    All pages are used, without sampling. Each task pre-aggregates its pages by host, and the partial wrappers are
    merged in two stages. This avoids shuffling HTML and prevents task skew on very large hosts.
    """
    host_pages = pages.select(_extract_host().alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    partial_wrappers = arrays.map_batches(
        host_pages.withColumn("html", F.make_valid_utf8("html")),
        _build_partial_wrappers,
        _WRAPPERS_SCHEMA,
    )
    salted = partial_wrappers.withColumn(
        "lane", F.spark_partition_id() % _MERGE_BUCKETS
    ).repartition("host", "lane")
    merged = arrays.map_batches(
        salted.sortWithinPartitions("host", "wrapper"),
        partial(_merge_wrappers, False),
        _WRAPPERS_SCHEMA,
    )
    by_host = merged.repartition("host").sortWithinPartitions("host", "wrapper")
    return materialize(
        arrays.map_batches(by_host, partial(_merge_wrappers, True), _WRAPPERS_SCHEMA)
    )


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each row of ``pages``.

    Each page is aligned with its host's wrapper to separate constant template blocks from variable content.
    Adverts and comments also vary, so only the region containing the page's prose is kept, excluding elements
    marked up as menus, adverts, forms or other boilerplate.

    No template is applied if the URL is null or the host has no wrapper. Null HTML yields empty text, and malformed
    HTML is parsed on a best-effort basis. Duplicate rows are each extracted, and duplicates of an article do not
    cause it to be classified as template. Other columns are ignored, and empty input yields an empty result.
    """
    html = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    host_pages = pages.select(
        F.col("page_id").cast("long"), "url", html, _extract_host().alias("host")
    )
    joined = host_pages.join(
        broadcast_if_small(wrappers, *get_text_size_stats(wrappers, "wrapper")),
        "host",
        "left",
    )
    return arrays.map_batches(
        joined.drop("host"), _extract_article_batches, _ARTICLES_SCHEMA
    )


def _extract_host() -> Column:
    return F.regexp_extract(
        F.lower(F.trim("url")),
        r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )


def _iter_rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    batch[column][offset : offset + _ROWS_PER_BATCH].to_pylist()
                    for column in columns
                )
            )


def _to_batches(schema: pa.Schema, rows: Iterator[tuple]) -> Batches:
    return (
        pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _build_partial_wrappers(batches: Batches) -> Batches:
    def iter_partial_wrappers() -> Iterator[tuple[str, str]]:
        wrapper_cache: dict[str, TemplateNode] = {}
        for host, html in _iter_rows(batches, "host", "html"):
            tree = parse_html(html)
            page_wrapper = TemplateNode.of_page(
                tree, digest("\n".join(extract_article_blocks(tree)))
            )
            wrapper = wrapper_cache[host] = wrapper_cache.pop(host, page_wrapper)
            if wrapper is not page_wrapper:
                wrapper.absorb(page_wrapper)
            if len(wrapper_cache) > _HOSTS_IN_MEMORY:
                lru_host = next(iter(wrapper_cache))
                yield lru_host, wrapper_cache.pop(lru_host).to_json()
        yield from (
            (host, wrapper.to_json()) for host, wrapper in wrapper_cache.items()
        )

    return _to_batches(_WRAPPERS_SCHEMA, iter_partial_wrappers())


def _merge_wrappers(finish: bool, batches: Batches) -> Batches:
    def iter_merged_wrappers() -> Iterator[tuple[str, str]]:
        for host, rows in groupby(
            _iter_rows(batches, "host", "wrapper"), itemgetter(0)
        ):
            wrapper = TemplateNode.from_json(next(rows)[1])
            for _, wrapper_json in rows:
                wrapper.absorb(TemplateNode.from_json(wrapper_json))
            if finish:
                wrapper.keep_template(wrapper.pages)
            if not finish or wrapper.pages >= TEMPLATE_ARTICLES:
                yield host, wrapper.to_json()

    return _to_batches(_WRAPPERS_SCHEMA, iter_merged_wrappers())


def _extract_article_batches(batches: Batches) -> Batches:
    load_wrapper = lru_cache(_HOSTS_IN_MEMORY)(TemplateNode.from_json)

    def extract_text(html: str, wrapper: str | None) -> str:
        tree = parse_html(html)
        template = (
            set(load_wrapper(wrapper).template_nodes(TemplateNode.of_page(tree, "")))
            if wrapper
            else set()
        )
        return "\n".join(extract_article_blocks(tree, template))

    pages = _iter_rows(batches, "page_id", "url", "html", "wrapper")
    return _to_batches(
        _ARTICLES_SCHEMA,
        (
            (page_id, url, extract_text(html, wrapper))
            for page_id, url, html, wrapper in pages
        ),
    )

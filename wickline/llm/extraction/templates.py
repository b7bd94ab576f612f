"""Site template removal: hash element subtrees, count them per host, and remove those that recur.

Frequency counting detects a site's menus, notices and footers regardless of how they are marked up. It cannot detect
content that varies between pages, such as reader comments, or anything on a host with only one or two pages. After
template removal, blocks that the markup identifies as boilerplate or as outside the article are therefore removed too.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    octet_length,
    size,
    sort_array,
    when,
)
from xxhash import xxh3_64_intdigest

from wickline.llm.extraction.outline import PageOutline, parse_outline
from wickline.llm.support.arrays import slice_by_weight
from wickline.llm.support.tasks import (
    SLICE_BYTES,
    map_batches,
    map_texts,
    to_utf8_bytes,
)
from wickline.llm.url_filter import url_host
from wickline.operators.skew import salted_lookup, with_group_aggregates
from wickline.storage.scratch import materialize, materialize_result

MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 100

# Never a real subtree hash. It is added to every page, so its count equals the page count.
_PAGE_COUNT_SENTINEL = -1


@dataclass(frozen=True)
class Recurrence:
    """Minimum number and fraction of a host's distinct pages that must contain a subtree to classify it as template."""

    pages: int
    share: float


# Articles quote each other and have multiple versions, so the threshold for removing article content is much higher.
OUTSIDE_ARTICLE_THRESHOLD = Recurrence(pages=3, share=0.02)
WITHIN_ARTICLE_THRESHOLD = Recurrence(pages=5, share=0.8)


def learn_templates(
    pages: DataFrame,
    around_article: Recurrence = OUTSIDE_ARTICLE_THRESHOLD,
    within_article: Recurrence = WITHIN_ARTICLE_THRESHOLD,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each host's subtree hashes to remove outside (`around_article`) and inside (`within_article`) articles.

    Pages with the same article are counted once. Regardless of page count, the length of a host's lists is bounded by
    its mean number of subtrees per page divided by the required `share`.
    """
    host = url_host(url_column)
    schema = "article bigint, subtrees array<bigint>"
    page_hashes = map_texts(
        pages.filter(host != ""),
        html_column,
        [host.alias("host")],
        _hash_subtrees,
        schema,
    )
    distinct_pages = page_hashes.groupBy("host", "article").agg(
        F.min("subtrees").alias("subtrees")
    )
    counts = (
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    candidates = materialize(
        counts.filter(col("count") >= min(around_article.pages, within_article.pages)),
        "subtrees",
    )
    is_template_outside, is_template_within = (
        (col("count") >= threshold.pages)
        & (col("count") / col("host_pages") >= threshold.share)
        for threshold in (around_article, within_article)
    )
    recurring = with_group_aggregates(
        candidates, "host", "subtree", host_pages=F.max("count")
    )
    recurring = recurring.filter(
        (col("subtree") != _PAGE_COUNT_SENTINEL)
        & (is_template_outside | is_template_within)
    )
    return recurring.groupBy("host").agg(
        sort_array(collect_list("subtree")).alias("around_article"),
        sort_array(collect_list(when(is_template_within, col("subtree")))).alias(
            "within_article"
        ),
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's page_id, url, main `text` and removed character counts (`template_chars`, `furniture_chars`).

    `templates` is the output of `learn_templates` and is learned from `pages` by default. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with a space in page order. Null or empty
    HTML produces empty text, and pages are never truncated. No template applies if the URL is null or has no host.
    Null ids are preserved, duplicate rows are all returned but counted once, and empty input produces empty output.

    Templates are broadcast if their estimated size is at most `max_broadcast_bytes`. Otherwise a salted shuffle join
    is used, which spreads large hosts across all tasks.
    """
    input_pages = pages.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).cast("string").alias("url"),
        to_utf8_bytes(html_column).alias("html"),
    )
    if templates is None:
        templates = materialize_result(
            pages.sparkSession, "templates", lambda: learn_templates(input_pages)
        )
    input_pages = input_pages.withColumn("host", url_host("url"))
    row_bytes = (
        _ROW_OVERHEAD_BYTES
        + octet_length("host")
        + 8 * (size("around_article") + size("within_article"))
    )
    if (templates.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        joined = input_pages.join(broadcast(templates), "host", "left")
    else:
        joined = salted_lookup(input_pages, templates, "host", spread_by="page_id")
    schema = "page_id bigint, url string, text string, template_chars bigint, furniture_chars bigint"
    return map_batches(joined, _remove_templates, schema)


def _hash_subtrees(pages: list[str]) -> dict:
    outlines = [parse_outline(html) for html in pages]
    articles = (
        "\n".join(
            outline.blocks[idx].text for idx in sorted(_find_article_blocks(outline))
        )
        for outline in outlines
    )
    return {
        "article": [xxh3_64_intdigest(article.encode()) >> 1 for article in articles],
        "subtrees": [
            sorted({_PAGE_COUNT_SENTINEL, *(tree.digest for tree in outline.subtrees)})
            for outline in outlines
        ],
    }


def _remove_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["html"]).to_numpy(), SLICE_BYTES
        ):
            pages = batch[row_slice]
            results = [
                _extract_page_text(
                    parse_outline(html.as_py().decode(errors="replace")),
                    _to_hash_set(outside_hashes),
                    _to_hash_set(within_hashes),
                )
                for html, outside_hashes, within_hashes in zip(
                    pages["html"], pages["around_article"], pages["within_article"]
                )
            ]
            result_columns = dict(
                zip(
                    ("text", "template_chars", "furniture_chars"),
                    map(pa.array, zip(*results)),
                )
            )
            yield pa.record_batch(
                {"page_id": pages["page_id"], "url": pages["url"], **result_columns}
            )


def _to_hash_set(hashes: pa.ListScalar) -> set[int]:
    return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()


def _extract_page_text(
    outline: PageOutline, outside_hashes: set[int], within_hashes: set[int]
) -> tuple[str, int, int]:
    """Return a page's main text and the number of characters removed as template and as other boilerplate."""
    blocks = outline.blocks
    article_indices = _find_article_blocks(outline)
    marked_indices = [idx for idx in article_indices if blocks[idx].in_article]
    article_range = (
        range(min(marked_indices), max(marked_indices) + 1)
        if marked_indices
        else outline.densest
    )
    template_indices: set[int] = set()
    for digest, block_range in reversed(outline.subtrees):
        overlaps_article = (
            block_range.start < article_range.stop
            and article_range.start < block_range.stop
        )
        if block_range.start not in template_indices and digest in (
            within_hashes if overlaps_article else outside_hashes
        ):
            template_indices.update(block_range)
    main_texts = [
        blocks[idx].text for idx in sorted(article_indices - template_indices)
    ]
    template_chars = sum(len(blocks[idx].text) for idx in template_indices)
    boilerplate_chars = (
        sum(len(block.text) for block in blocks)
        - template_chars
        - sum(map(len, main_texts))
    )
    return " ".join(main_texts), template_chars, boilerplate_chars


def _find_article_blocks(outline: PageOutline) -> set[int]:
    """Return the indices of non-boilerplate blocks marked as article, falling back to all that are not link lists."""
    content_blocks = {
        idx: block for idx, block in enumerate(outline.blocks) if not block.is_furniture
    }
    marked_indices = {idx for idx, block in content_blocks.items() if block.in_article}
    return marked_indices or {
        idx
        for idx, block in content_blocks.items()
        if not block.mostly_links or idx in outline.densest
    }

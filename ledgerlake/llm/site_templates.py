"""Extract the main text of web pages by removing site-level boilerplate.

Each block element's subtree is hashed, Spark counts the pages per host that contain each hash, and
recurring subtrees are removed. Frequency alone misses hosts with few pages and reader comments, so
elements whose markup identifies them as menus, adverts, comments and so on are also removed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    when,
    xxhash64,
)

from ledgerlake.llm.batches import (
    long_column,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
)
from ledgerlake.llm.html_tree import Block, Page, Subtree, read_page, signed_hash
from ledgerlake.llm.urls import url_host
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.runtime import materialize, materialize_and_clean_up

# A subset of a page's blocks, keyed by block index.
Blocks = dict[int, Block]

_BATCH_BYTES = 1024**2
_OUTLINE_SCHEMA = (
    "page long, site long, content long, "
    "subtrees array<struct<slot long, digest long, is_in_article boolean>>"
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for site template detection. Duplicate pages are counted once throughout.

    A subtree is recurring if it appears on at least ``min_pages`` pages of a host, or
    ``min_article_pages`` when inside an ``<article>``. A recurring subtree is part of the template
    if it appears on at least ``min_share`` of the host's pages. Rotating content such as adverts
    also qualifies if recurring subtrees make up that share of the occurrences in its layout slot.
    A paragraph shared by only some articles meets neither condition.

    If ``use_markup`` is false, only recurrence is used. Up to ``max_broadcast`` template hashes are
    broadcast; larger sets are joined to their pages instead, with the same result.
    """

    min_pages: int = 3
    min_article_pages: int = 8
    min_share: float = 0.6
    use_markup: bool = True
    max_broadcast: int = 4_000_000


def extract_main_text(
    pages_df: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, n_template_blocks)`` per ``(page_id, url, html)``.

    ``text`` holds the remaining blocks in page order, separated by two newlines. Character
    references are decoded and whitespace within a block is collapsed to one space. Null pages and
    pages with no remaining blocks produce empty text. Pages without a host are filtered by markup
    only. Duplicate rows and rows with a null id are preserved. Empty input produces empty output.
    """
    source_df = pages_df.select(
        long_column("page_id"),
        col("url").cast("string"),
        url_host("url"),
        sanitize_text("html"),
    ).withColumn("page", xxhash64("page_id", "url"))
    outlines = materialize(_build_outlines(source_df.filter(col("host") != ""), rules))
    templates_df = materialize_and_clean_up(
        pages_df.sparkSession, partial(_detect_templates, outlines, rules)
    )

    if templates_df.count() <= rules.max_broadcast:
        template_digests = np.sort(templates_df.toArrow()["digest"].to_numpy())
        source_df = source_df.withColumn("templates", lit(None).cast("array<long>"))
    else:
        template_digests = np.zeros(0, np.int64)
        digests_df = outlines.select("page", explode("subtrees.digest").alias("digest"))
        templates_agg = sort_array(collect_set("digest")).alias("templates")
        page_templates_df = (
            digests_df.join(templates_df, "digest").groupBy("page").agg(templates_agg)
        )
        source_df = source_df.join(
            prepare_for_skew_join(page_templates_df), "page", "left"
        )
    broadcast_digests = pages_df.sparkSession.sparkContext.broadcast(template_digests)

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts, n_template_blocks = [], []
        for page, page_digests in zip(
            _parse_pages(batch), batch["templates"].to_pylist()
        ):
            in_template = _template_block_mask(
                page,
                (
                    broadcast_digests.value
                    if page_digests is None
                    else np.array(page_digests)
                ),
            )
            texts.append(
                "\n\n".join(extract_main_blocks(page, in_template, rules.use_markup))
            )
            n_template_blocks.append(sum(in_template))
        return [
            batch["page_id"],
            batch["url"],
            texts,
            list(map(len, texts)),
            n_template_blocks,
        ]

    schema = (
        "page_id long, url string, text string, n_chars long, n_template_blocks long"
    )
    return map_texts(source_df.drop("page"), extract_batch, schema, _BATCH_BYTES)


def extract_main_blocks(
    page: Page, in_template: Sequence[bool], use_markup: bool
) -> list[str]:
    """Return the text of each main content block, given a mask of the page's template blocks.

    A mostly recurring article is treated as a duplicate article, not template, and is kept intact.
    """
    candidate_blocks = {
        index: block
        for index, block in enumerate(page.blocks)
        if not (use_markup and block.is_furniture)
    }
    article_blocks = {
        index: block for index, block in candidate_blocks.items() if block.article
    }
    recurring_blocks = {
        index: block for index, block in article_blocks.items() if in_template[index]
    }
    is_duplicate = 2 * _total_text_length(recurring_blocks) > _total_text_length(
        article_blocks
    )
    filtered_blocks = {
        index: block
        for index, block in candidate_blocks.items()
        if not in_template[index] or (block.article and is_duplicate)
    }
    content_blocks = (
        _select_content_by_markup(page, filtered_blocks)
        if use_markup
        else filtered_blocks
    )
    return [block.text for block in content_blocks.values()]


def _select_content_by_markup(page: Page, blocks: Blocks) -> Blocks:
    """Select article blocks, or the title's section if articles are absent or only teasers."""
    blocks = {
        index: block for index, block in blocks.items() if block.is_in_main
    } or blocks
    article_blocks = {index: block for index, block in blocks.items() if block.article}
    n_articles = len({block.article for block in article_blocks.values()})
    if n_articles == 1 or 2 * _total_text_length(article_blocks) > _total_text_length(
        blocks
    ):
        return article_blocks
    prose_blocks = {
        index: block
        for index, block in blocks.items()
        if not block.article and (block.is_title or not block.is_all_links)
    }
    return _select_title_blocks(page, prose_blocks)


def _select_title_blocks(page: Page, blocks: Blocks) -> Blocks:
    """Select blocks in the smallest subtree containing the page's only title and most of its text.

    Other subtrees in the same layout slot are included. This excludes content such as comments
    that neither recurs nor is identified by its markup.
    """
    title_indices = [index for index, block in blocks.items() if block.is_title]
    if len(title_indices) != 1:
        return blocks
    lengths = np.zeros(len(page.blocks), np.int64)
    lengths[list(blocks)] = [
        0 if block.is_title else len(block.text) for block in blocks.values()
    ]
    offsets = lengths_to_offsets(lengths)
    for slot, _, _, start, end in page.subtrees:
        if (
            start <= title_indices[0] < end
            and 2 * (offsets[end] - offsets[start]) > offsets[-1]
        ):
            in_slot = _subtree_block_mask(
                [subtree for subtree in page.subtrees if subtree.slot == slot], page
            )
            return {index: block for index, block in blocks.items() if in_slot[index]}
    return blocks


def _total_text_length(blocks: Blocks) -> int:
    return sum(len(block.text) for block in blocks.values())


def _parse_pages(batch: pa.RecordBatch) -> list[Page]:
    return list(map(read_page, batch["text"].to_pylist(), batch["host"].to_pylist()))


def _build_outlines(source_df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each page's distinct subtrees and a content hash for deduplicating pages."""

    def build_outline_batch(batch: pa.RecordBatch) -> list:
        content_hashes, subtrees = [], []
        for page in _parse_pages(batch):
            blocks = extract_main_blocks(
                page, [False] * len(page.blocks), rules.use_markup
            )
            content_hashes.append(signed_hash("\n".join(blocks)))
            subtrees.append(
                list(dict.fromkeys(subtree[:3] for subtree in page.subtrees))
            )
        return [batch["page"], batch["site"], content_hashes, subtrees]

    input_df = source_df.select("page", xxhash64("host").alias("site"), "host", "text")
    return map_texts(input_df, build_outline_batch, _OUTLINE_SCHEMA, _BATCH_BYTES)


def _detect_templates(outlines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each template subtree's ``digest``, without shuffling a whole host into one task."""
    distinct_pages_df = outlines.groupBy("site", "content").agg(
        F.min("subtrees").alias("subtrees")
    )
    page_threshold = when(col("is_in_article"), rules.min_article_pages).otherwise(
        rules.min_pages
    )
    subtree_counts_df = materialize(
        distinct_pages_df.select("site", inline("subtrees"))
        .groupBy("site", "slot", "digest", "is_in_article")
        .agg(count("*").alias("n_pages"))
        .withColumn("recurs", col("n_pages") >= page_threshold)
    )
    site_counts_df = outlines.groupBy("site").agg(
        count_distinct("content").alias("site_pages")
    )
    slot_counts_df = (
        subtree_counts_df.groupBy("slot")
        .agg(
            F.sum("n_pages").alias("fillings"),
            F.sum(when(col("recurs"), col("n_pages"))).alias("recurring_fillings"),
        )
        .filter(col("recurring_fillings") > 0)
    )
    is_static = col("n_pages") / col("site_pages") >= rules.min_share
    is_rotating = (
        col("recurring_fillings") / greatest("fillings", "site_pages")
        >= rules.min_share
    )
    return (
        subtree_counts_df.filter("recurs")
        .join(prepare_for_skew_join(slot_counts_df), "slot")
        .join(prepare_for_skew_join(site_counts_df), "site")
        .filter(is_static | is_rotating)
        .select("digest")
    )


def _template_block_mask(page: Page, sorted_templates: np.ndarray) -> list[bool]:
    digests = np.array([subtree.digest for subtree in page.subtrees], np.int64)
    left, right = (
        np.searchsorted(sorted_templates, digests, side) for side in ("left", "right")
    )
    return _subtree_block_mask(compress(page.subtrees, right > left), page)


def _subtree_block_mask(subtrees: Iterable[Subtree], page: Page) -> list[bool]:
    """Return a mask of the page's blocks that are contained in any of the subtrees."""
    depth_changes = [0] * (len(page.blocks) + 1)
    for subtree in subtrees:
        depth_changes[subtree.start] += 1
        depth_changes[subtree.end] -= 1
    return [depth > 0 for depth in accumulate(depth_changes[:-1])]

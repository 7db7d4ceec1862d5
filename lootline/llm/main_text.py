"""Extract the article text of each web page using the main slot of its host's template."""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from lootline.llm.corpus import sanitize_text
from lootline.llm.execution import Batches, map_batches, rebatch_by_text_size
from lootline.llm.html_blocks import HEADING_TAGS, Block, Element, Page, read_page
from lootline.llm.page_templates import (
    BYTES_PER_BATCH,
    get_block_container,
    host,
    prose_score,
)
from lootline.operators.balance import detect_hot_groups, ensure_parallelism
from lootline.operators.joins import salted_lookup_join

# Above this total of hosts, fixed texts and slots, templates are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_TOKENS = 1_000_000


def _find_article_slot(
    page: Page, content_blocks: list[Block], main_slot: int | None, slots: Sequence[int]
) -> int:
    """Return the article's ``role`` or ``seat`` token: the host's main slot if present, else the page's top-ranked slot.

    If the main slot is missing and the container with the highest prose score is not a known slot, the layout is
    unknown and that container is used instead.
    """
    page_tokens = {
        token for element in page.elements for token in (element.role, element.seat)
    }
    if main_slot in page_tokens:
        return main_slot
    container_scores = Counter()
    for block in content_blocks:
        container_scores[get_block_container(block)] += prose_score(block)
    best_container = max(
        container_scores, key=container_scores.get, default=page.elements[0]
    )
    return (
        next(slot for slot in slots if slot in page_tokens)
        if best_container.role in slots
        else best_container.role
    )


def _get_content_region(
    page: Page, content_blocks: list[Block], slot: int
) -> set[Element]:
    """Return all elements in a slot, expanded to its enclosing article or to a container that holds the headline."""
    headline_containers = {
        get_block_container(block)
        for block in content_blocks
        if block.element.name == "h1"
    }
    region = set()
    for element in (
        element for element in page.elements if slot in (element.role, element.seat)
    ):
        outer = element.parent and element.parent.container
        if (
            element.article
            or element in headline_containers
            or outer not in headline_containers
        ):
            region.add(element.article or element)
        elif outer.parent:
            region.add(outer)
        else:
            region |= {
                element,
                *(
                    other
                    for other in page.elements
                    if other.name == "h1" and other.container is outer
                ),
            }
    return _with_descendants(page, region)


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _is_link_list(block: Block) -> bool:
    return block.element.name not in {"p", *HEADING_TAGS} and 5 * block.unlinked < len(
        block.text
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_preceding_headline(page: Page, first_block: Block) -> list[Block]:
    """Find the headline, if any, in a separate wrapper immediately before an article's ``first_block``.

    Top-level wrappers and wrappers that contain a menu are treated as site headers and ignored.
    """
    ancestors = set(_iter_self_and_ancestors(first_block.element))
    previous = next(
        (
            block.element
            for block in reversed(page.blocks)
            if block.place < first_block.place
        ),
        None,
    )
    wrappers = [
        element
        for element in _iter_self_and_ancestors(previous)
        if element not in ancestors
    ]
    if (
        not wrappers
        or not wrappers[-1].holds_title
        or wrappers[-1].parent is page.elements[0]
    ):
        return []
    wrapper_subtree = _with_descendants(page, {wrappers[-1]})
    blocks = [block for block in page.blocks if block.element in wrapper_subtree]
    titles = [
        block for block in blocks if block.element.name == "h1" and block.unlinked
    ]
    if any(map(_is_link_list, blocks)):
        return []
    return [
        title
        for title in titles
        if title.element.in_header or not title.element.furniture
    ][-1:]


def article_of(
    page: Page,
    fixed_texts: Collection[int],
    main_slot: int | None,
    slots: Sequence[int] = (),
) -> str:
    """Return a page's headline and main-slot text, excluding boilerplate, template text and link lists."""
    blocks = [
        block
        for block in page.blocks
        if not block.element.furniture and not _is_link_list(block)
    ]
    content_blocks = [block for block in blocks if block.token not in fixed_texts]
    region = _get_content_region(
        page,
        content_blocks or blocks,
        _find_article_slot(page, content_blocks or blocks, main_slot, slots),
    )
    region_blocks, region_content = (
        [block for block in candidates if block.element in region]
        for candidates in (blocks, content_blocks)
    )
    # An article repeated on most of a host's pages looks like template text, including its headline.
    headline_is_fixed = [
        block.token in fixed_texts
        for block in region_blocks
        if block.element.name == "h1" and block.element.article
    ]
    is_repeated = not region_content or (headline_is_fixed and all(headline_is_fixed))
    article = region_blocks if is_repeated else region_content
    if article and not any(
        block.element.name == "h1" or block.element.article for block in region_blocks
    ):
        article = [
            title
            for title in _find_preceding_headline(page, region_blocks[0])
            if title.token not in fixed_texts
        ] + article
    return "\n\n".join(block.text for block in article)


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, BYTES_PER_BATCH):
        pages = map(read_page, batch["host"].to_pylist(), batch["text"].to_pylist())
        fixed_texts = (set(texts.as_py() or ()) for texts in batch["texts"])
        slots = (ranked_slots.as_py() or () for ranked_slots in batch["slots"])
        articles = pa.array(
            map(article_of, pages, fixed_texts, batch["main_slot"].to_pylist(), slots),
            pa.string(),
        )
        yield batch.select(["page_id", "url"]).append_column("text", articles)


def extract_main_text(
    pages: DataFrame, templates: DataFrame, max_broadcast: int = MAX_BROADCAST_TOKENS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, using ``templates`` from :func:`infer_templates`.

    Blocks are joined with a blank line, in page order. Null or empty pages, and pages without an article, produce an
    empty string. If a host has no template, extraction relies on the page alone. Pages without a host are grouped as
    one host. Ids and URLs pass through unchanged, including nulls and duplicates.
    """
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        host().alias("host"),
        sanitize_text("html").alias("text"),
    )
    templates = templates.select("host", "texts", "slots", "main_slot")
    if (
        templates.agg(F.sum(size("texts") + size("slots") + 1)).first()[0] or 0
    ) <= max_broadcast:
        df = ensure_parallelism(df, ["page_id"]).join(
            broadcast(templates), "host", "left"
        )
    else:
        df = salted_lookup_join(
            df, templates, ["host"], detect_hot_groups(df, ["host"])
        )
    return map_batches(
        df, _extract_text_batches, "page_id long, url string, text string"
    )

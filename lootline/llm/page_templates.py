"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, SIGMOD 2003).

A token is an element's role, or a text within a role. Tokens emitted by the same part of a template occur equally
often on every page, so they share an occurrence vector and form a class. A class is valid if it is frequent, contains
markup, is consistently ordered, and is nested in a valid class. Valid classes form the template; the rest are slots.
Each of a host's layouts produces its own classes, nested as siblings under the classes that the layouts share.

Vectors are compared by an XOR of hashes, which supports partial aggregation, so no task needs all of a host's pages.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from lootline.llm.arrays import lengths_to_offsets
from lootline.llm.corpus import sanitize_text
from lootline.llm.execution import (
    Batches,
    map_batches,
    materialize,
    rebatch_by_text_size,
)
from lootline.llm.html_blocks import Block, Element, Page, read_page
from lootline.operators.balance import ensure_parallelism
from lootline.operators.joins import lookup_join
from lootline.operators.lineage import delete_materialised

# A frequent class occurs on at least this many distinct pages, and on more than this fraction of its host's pages.
MIN_PAGES = 4
MIN_SHARE = 0.1
# A class is ordered if its tokens appear in the same order on at least this fraction of those pages.
MIN_ORDERED_SHARE = 0.8

BYTES_PER_BATCH = 2 << 20
_FEATURE_COLUMNS = ("token", "parent", "is_text", "seat", "place", "times", "prose")
# Prose score multiplier, applied once per cue: inside the main section, inside an article, and near the headline.
_CUE_WEIGHT = 4
# When a role repeats a fixed number of times, a position (seat) with this fraction of its prose gets its own slot.
_SEAT_SHARE = 0.6


def host() -> Column:
    """Return the lowercase host of ``url``, or an empty string if it has none."""
    url_host = regexp_extract(
        "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1
    )
    return make_valid_utf8(lower(coalesce(url_host, lit(""))))


def get_block_container(block: Block) -> Element:
    """Return the container a block is attributed to. A bare div with its own text is treated as a paragraph."""
    element = block.element
    return element.parent.container if element.is_bare else element.container


def prose_score(block: Block) -> int:
    """Score a block as evidence that its container is the main slot, ignoring link text and boilerplate."""
    container = get_block_container(block)
    is_near_headline = container.is_titled or (
        container.parent and container.parent.container.is_titled
    )
    num_cues = sum(map(bool, (container.in_main, container.article, is_near_headline)))
    return 0 if block.element.furniture else block.unlinked * _CUE_WEIGHT**num_cues


def _get_token_occurrences(page: Page) -> list[tuple[int, ...]]:
    """Return the ``_FEATURE_COLUMNS`` of each distinct token on a page. An element's prose sums its blocks' scores."""
    root, *descendants = page.elements
    occurrences = [
        (root.role, 0, 0, 0, 0),
        *(
            (element.role, element.parent.role, 0, 0, element.place)
            for element in descendants
        ),
    ]
    occurrences += [
        (element.seat, element.role, 0, element.seat, element.place)
        for element in descendants
        if element.seat
    ]
    prose_scores = Counter()
    for block in page.blocks:
        container = get_block_container(block)
        score = prose_score(block)
        occurrences.append(
            (block.token, container.role, 1, container.seat, block.place)
        )
        for token in (block.token, container.role, container.seat):
            prose_scores[token] += score
    counts = Counter(row[0] for row in occurrences)
    first_occurrences = {row[0]: row for row in reversed(occurrences)}
    return [
        (*row, counts[token], prose_scores[token])
        for token, row in first_occurrences.items()
    ]


def _tokenise_pages(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, BYTES_PER_BATCH):
        pages = map(read_page, batch["host"].to_pylist(), batch["text"].to_pylist())
        features = [np.array(_get_token_occurrences(page), np.int64) for page in pages]
        offsets = lengths_to_offsets(
            np.array([len(page_features) for page_features in features])
        ).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(np.concatenate(features).T, _FEATURE_COLUMNS),
        )
        yield batch.drop_columns("text").append_column("tokens", tokens)


def _frequent_tokens(occurrences: DataFrame, min_pages: int) -> DataFrame:
    """Return each host's frequent tokens with the hash of their occurrence ``vector``."""
    token_stats = occurrences.groupBy("host", "token", "parent", "is_text").agg(
        count("*").alias("pages"),
        bit_xor(xxhash64("page", "times")).alias("vector"),
        F.min("seat").alias("seat"),
        avg("times").alias("times"),
        (F.min("times") == F.max("times")).alias("is_steady"),
        F.sum("prose").alias("prose"),
    )
    host_stats = occurrences.groupBy("host").agg(
        count_if(col("parent") == 0).alias("host_pages"),
        F.sum(col("prose") * col("is_text")).alias("host_prose"),
    )
    token_stats = lookup_join(
        token_stats.filter(col("pages") >= min_pages), host_stats, ["host"], "inner"
    )
    return token_stats.filter(col("pages") > MIN_SHARE * col("host_pages"))


def _find_ordered_classes(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the ``vector`` of each class that contains markup and has a consistent token order."""
    class_occurrences = lookup_join(
        occurrences, tokens.select("token", "vector"), ["token"], "inner"
    )
    page_orders = class_occurrences.groupBy("vector", "page").agg(
        xxhash64(sort_array(collect_list(struct("place", "token")))["token"]).alias(
            "order"
        ),
        F.min("is_text").alias("only_text"),
    )
    order_counts = (
        page_orders.filter(col("only_text") == 0).groupBy("vector", "order").count()
    )
    agreement = order_counts.groupBy("vector").agg(
        (F.max("count") / F.sum("count")).alias("share")
    )
    return agreement.filter(col("share") >= MIN_ORDERED_SHARE).select("vector")


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return the ``elements``, static ``texts``, ``slots`` and ``main_slot`` of each ``host`` that has a template.

    Pages with identical markup are deduplicated. A frequent token occurs on over a tenth of the pages, so a template
    has at most ten times as many tokens as the host's average page. Slots are ranked by non-template prose per
    occurrence, which favours one article over many comments. The main slot is the highest-scoring slot present on
    most pages; it is null if more prose falls outside those common slots.
    """
    html_df = pages.select(host().alias("host"), sanitize_text("html").alias("text"))
    html_df = ensure_parallelism(
        html_df.withColumn("page", xxhash64("host", "text")), ["page"]
    )
    schema = f"host string, page long, tokens array<struct<{', '.join(f'{name}: long' for name in _FEATURE_COLUMNS)}>>"
    tokenised = materialize(
        map_batches(html_df, _tokenise_pages, schema).distinct(), "page_tokens"
    )
    occurrences = tokenised.select("host", "page", inline("tokens"))

    tokens = materialize(_frequent_tokens(occurrences, min_pages), "frequent_tokens")
    members = tokens.join(_find_ordered_classes(occurrences, tokens), "vector")
    member_struct = struct(
        "token",
        "parent",
        "is_text",
        "vector",
        "seat",
        "pages",
        "times",
        "is_steady",
        "prose",
    )
    members_by_host = members.groupBy("host", "host_prose").agg(
        collect_list(member_struct).alias("members")
    )
    schema = "host string, elements array<long>, texts array<long>, slots array<long>, main_slot long"
    templates = materialize(
        map_batches(members_by_host, _build_templates, schema), "templates"
    )
    delete_materialised(tokenised, tokens)
    return templates


def _build_templates(batches: Batches) -> Batches:
    for batch in batches:
        templates = map(
            _build_template,
            (members.as_py() for members in batch["members"]),
            batch["host_prose"].to_pylist(),
        )
        elements, texts, slots, main_slots = zip(*templates, strict=True)
        list_columns = [
            pa.array(tokens, pa.list_(pa.int64()))
            for tokens in (elements, texts, slots)
        ]
        columns = [batch["host"], *list_columns, pa.array(main_slots, pa.int64())]
        yield pa.record_batch(
            columns, names=["host", "elements", "texts", "slots", "main_slot"]
        )


def _build_template(
    members: list[dict], all_prose: int
) -> tuple[list[int], list[int], list[int], int | None]:
    """Prune classes that are unreachable from the root, then find the slots in the remaining classes."""
    while True:
        valid_parents = {0} | {member["token"] for member in members}
        orphaned_classes = {
            member["vector"]
            for member in members
            if member["parent"] not in valid_parents
        }
        if not orphaned_classes:
            break
        members = [
            member for member in members if member["vector"] not in orphaned_classes
        ]

    elements = {member["token"]: member for member in members if not member["is_text"]}
    texts = [member for member in members if member["is_text"]]
    return (
        sorted(elements),
        sorted(text["token"] for text in texts),
        *_find_slots(elements, texts, all_prose),
    )


def _find_slots(
    elements: dict[int, dict], texts: list[dict], all_prose: int
) -> tuple[list[int], int | None]:
    """Return the role and seat tokens containing non-template prose, highest score first, and the main slot."""
    content_scores = Counter(
        {token: element["prose"] for token, element in elements.items()}
    )
    for text in texts:
        content_scores.subtract(
            dict.fromkeys((text["parent"], text["seat"]), text["prose"])
        )

    slots = {token: token for token, element in elements.items() if not element["seat"]}
    for token, element in elements.items():
        role = element["parent"]
        if (
            element["seat"]
            and elements[role]["is_steady"]
            and content_scores[token] >= _SEAT_SHARE * content_scores[role]
        ):
            slots[role] = token
    content_slots = sorted(
        token for token in {*slots, *slots.values()} if content_scores[token] > 0
    )
    ranked_slots = sorted(
        content_slots,
        key=lambda token: -content_scores[token]
        / (elements[token]["times"] * elements[token]["pages"]),
    )

    num_pages = max((element["pages"] for element in elements.values()), default=0)
    common_slots = {
        role: slot
        for role, slot in slots.items()
        if 2 * elements[role]["pages"] > num_pages
    }
    best_slot = max(
        sorted(common_slots.values()),
        key=lambda token: content_scores[token] / elements[token]["times"],
        default=None,
    )
    return ranked_slots, (
        best_slot
        if content_scores[best_slot]
        > all_prose - sum(elements[role]["prose"] for role in common_slots)
        else None
    )

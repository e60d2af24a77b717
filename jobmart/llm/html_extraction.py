"""Main-text extraction from web pages by two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies blocks by length, stop-word density and link density. These features cannot separate
notices and comments from article prose, so it also uses the block's location: in page chrome, inside the detected
article container, or outside it. Boilerplate is rejected in any location. Short and medium-length blocks are left
undecided. In the second pass, which covers the whole page, they inherit the label of their nearest decided neighbours.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.corpus import map_texts, sanitize_text
from jobmart.llm.html_blocks import Block, Page, parse_page
from jobmart.llm.stop_words import STOP_WORDS

_SHORT_CHARS, _LONG_CHARS = 70, 200
_FEW_STOP_WORDS, _MANY_STOP_WORDS = 0.08, 0.16
# Articles may cite many sources, so a block inside one needs a much higher link density to count as a menu.
_MAX_LINK_DENSITY = 0.35
_MAX_LINK_DENSITY_IN_ARTICLE = 0.8
# Comments can be longer than the article, so boost the container of the first paragraph after the headline.
_OPENING_WEIGHT = 5
_ADVERT_CAPTIONS = frozenset(
    "ad advert advertisement anzeige publicidad publicité sponsored werbung".split()
)


class BlockLabel(Enum):
    """First-pass label of a block. ``FURNITURE`` (page chrome) is dropped without affecting neighbouring blocks."""

    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()
    FURNITURE = auto()


def extract_main_text(
    pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``pages``, extracted from its full ``html`` without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    The text is empty if the page is null or has no main text.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [
            [extract_page_text(html, stop_words) for html in html_batch.to_pylist()]
        ]

    return map_texts(
        pages.select("page_id", "url", sanitize_text("html").alias("text")),
        extract_batch,
        "text string",
    )


def extract_page_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    blocks, labels = page.blocks, [
        _classify_block(block, stop_words) for block in page.blocks
    ]
    if container := _find_article_blocks(page, labels):
        new_labels = _relabel_outside_container(
            blocks, labels, container
        ) | _relabel_inside_container(blocks, labels, container, stop_words)
        labels = [new_labels[index] for index in range(len(blocks))]
    labels = _ensure_good_block(blocks, labels, container)
    return " ".join(
        block.text
        for block, keep in zip(
            blocks, _classify_by_context(blocks, labels), strict=True
        )
        if keep
    )


def _classify_block(block: Block, stop_words: frozenset[str]) -> BlockLabel:
    """Classify a block by its own features, before the article container is known."""
    is_ad_caption = (
        block.text.strip(" -–—:").lower() in _ADVERT_CAPTIONS
        and not block.place.heading
    )
    if block.place.furniture or block.place.form or is_ad_caption:
        return BlockLabel.FURNITURE
    if block.link_density > _MAX_LINK_DENSITY or _is_boilerplate(block):
        return BlockLabel.BAD
    if len(block.text) < _SHORT_CHARS:
        return BlockLabel.SHORT
    density = _stop_word_density(block, stop_words)
    if len(block.text) > _LONG_CHARS:
        return BlockLabel.GOOD if density >= _MANY_STOP_WORDS else BlockLabel.LIKELY
    return BlockLabel.LIKELY if density >= _FEW_STOP_WORDS else BlockLabel.SHORT


def _stop_word_density(block: Block, stop_words: frozenset[str]) -> float:
    words = block.text.lower().split()
    return sum(map(stop_words.__contains__, words)) / len(words)


def _is_boilerplate(block: Block) -> bool:
    """Return whether a block is a menu entry or copyright line, which is rejected regardless of context."""
    is_menu = (
        block.link_density > _MAX_LINK_DENSITY_IN_ARTICLE and not block.place.heading
    )
    return is_menu or block.text.startswith("©")


def _find_article_blocks(page: Page, labels: Sequence[BlockLabel]) -> Sequence[int]:
    """Return the block indices of the likely article, or an empty list if neither markup nor prose identifies one."""
    if article := _find_semantic_region(page.blocks, labels, "article"):
        return article
    main = _find_semantic_region(page.blocks, labels, "main")
    region = _find_prose_container(page, labels, main or range(len(labels)))
    return region if main or len(region) < len(labels) else []


def _find_semantic_region(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], region_type: str
) -> list[int]:
    """Return the block indices of the ``article`` or ``main`` regions, if they contain enough prose or a headline."""
    region_ids = [getattr(block.place, region_type) for block in blocks]
    sizes = Counter()
    for region_id, block, label in zip(region_ids, blocks, labels, strict=True):
        if (
            region_id
            and label is not BlockLabel.FURNITURE
            and not _is_boilerplate(block)
        ):
            sizes[region_id] += len(block.text)
    prose_chars = sum(
        len(block.text)
        for block, label in zip(blocks, labels, strict=True)
        if label is BlockLabel.GOOD
    )
    headline_ids = {
        region_id
        for region_id, block in zip(region_ids, blocks, strict=True)
        if block.place.heading == 1
    } & sizes.keys()
    if 4 * sizes.total() < prose_chars and not headline_ids:
        return []
    # Regions much smaller than the largest may be teasers for other pages, so they are left to the second pass.
    max_size = max(sizes.values(), default=0)
    selected_ids = headline_ids | {
        region_id for region_id, size in sizes.items() if 4 * size >= max_size
    }
    return [
        index for index, region_id in enumerate(region_ids) if region_id in selected_ids
    ]


def _find_prose_container(
    page: Page, labels: Sequence[BlockLabel], region: Sequence[int]
) -> Sequence[int]:
    """Narrow a region to the container path that holds most of its prose, plus the preceding headline."""
    blocks, weights = page.blocks, Counter()
    paragraphs = (index for index in region if not blocks[index].place.heading)
    prose_indices = [
        index
        for index in paragraphs
        if labels[index] in (BlockLabel.GOOD, BlockLabel.LIKELY)
    ]
    for index in prose_indices:
        weights[blocks[index].place.path] += len(blocks[index].text)
    candidates = (
        index
        for index in reversed(region)
        if labels[index] not in (BlockLabel.BAD, BlockLabel.FURNITURE)
    )
    headline_index = next(
        (index for index in candidates if blocks[index].place.heading == 1), len(blocks)
    )
    if first_paragraph := next(
        (blocks[index] for index in prose_indices if index > headline_index), None
    ):
        weights[first_paragraph.place.path] *= _OPENING_WEIGHT
    if not weights or 2 * max(weights.values()) < weights.total():
        return region

    paths = page.paths_within(max(weights, key=weights.get))
    body_indices = [index for index in region if blocks[index].place.path in paths]
    lead_indices = range(headline_index, body_indices[0])
    return (
        body_indices
        if any(labels[index] is BlockLabel.BAD for index in lead_indices)
        else [*lead_indices, *body_indices]
    )


def _relabel_inside_container(
    blocks: Sequence[Block],
    labels: Sequence[BlockLabel],
    container: Sequence[int],
    stop_words: frozenset[str],
) -> dict[int, BlockLabel]:
    """Promote blocks in the container: medium-length prose is good, and other text needs only one good neighbour."""
    # With no good block the language may be unsupported, so a low stop-word density is not a useful signal.
    min_density = (
        _FEW_STOP_WORDS
        if any(labels[index] is BlockLabel.GOOD for index in container)
        else 0
    )

    def relabel(block: Block, label: BlockLabel) -> BlockLabel:
        if label in (BlockLabel.GOOD, BlockLabel.FURNITURE) or _is_boilerplate(block):
            return label
        if block.place.heading:
            return BlockLabel.GOOD if block.place.heading == 1 else BlockLabel.SHORT
        if label is BlockLabel.BAD:
            # Unlike a link to another page, a paragraph that cites sources has at least a sentence of non-link text.
            return (
                BlockLabel.LIKELY
                if len(block.text) * (1 - block.link_density) >= _SHORT_CHARS
                else label
            )
        is_prose = (
            len(block.text) >= _SHORT_CHARS
            and _stop_word_density(block, stop_words) >= min_density
        )
        return BlockLabel.GOOD if is_prose else BlockLabel.LIKELY

    new_labels = {index: relabel(blocks[index], labels[index]) for index in container}
    # Keep runs of short blocks with a large combined length: these are lists, tables or verse.
    for label, run in groupby(
        (index for index in container if not blocks[index].place.heading),
        labels.__getitem__,
    ):
        run_indices = list(run)
        if (
            label is BlockLabel.SHORT
            and sum(len(blocks[index].text) for index in run_indices) > _LONG_CHARS
        ):
            new_labels |= dict.fromkeys(run_indices, BlockLabel.GOOD)
    return new_labels


def _relabel_outside_container(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], container: Sequence[int]
) -> dict[int, BlockLabel]:
    """Demote prose outside the container so that it is never kept on its own.

    It needs one good neighbour if it is in a small article region that is not a teaser for another page, and two if
    it lies between parts of the container. Anywhere else it is rejected as a notice or comment.
    """
    teaser_ids = {
        block.place.article
        for block, label in zip(blocks, labels, strict=True)
        if label is BlockLabel.BAD
    }

    def relabel(index: int) -> BlockLabel:
        if labels[index] not in (BlockLabel.GOOD, BlockLabel.LIKELY):
            return labels[index]
        if (region_id := blocks[index].place.article) and region_id not in teaser_ids:
            return BlockLabel.LIKELY
        return (
            BlockLabel.SHORT if container[0] < index < container[-1] else BlockLabel.BAD
        )

    return {
        index: relabel(index) for index in set(range(len(blocks))).difference(container)
    }


def _ensure_good_block(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], container: Collection[int]
) -> list[BlockLabel]:
    """If the page has no good paragraph, promote the longest undecided block to seed the second pass."""
    labels = list(labels)
    if any(
        label is BlockLabel.GOOD and not block.place.heading
        for block, label in zip(blocks, labels, strict=True)
    ):
        return labels
    candidates = [
        index
        for index in container or range(len(labels))
        if labels[index] in (BlockLabel.LIKELY, BlockLabel.SHORT)
    ]
    if BlockLabel.GOOD not in labels:
        # If there is no headline either, a link-heavy line may be the article's only content.
        candidates += [
            i
            for i in container
            if labels[i] is BlockLabel.BAD and not _is_boilerplate(blocks[i])
        ]
    if candidates:
        labels[max(candidates, key=lambda index: len(blocks[index].text))] = (
            BlockLabel.GOOD
        )
    return labels


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[bool]:
    """Run the second pass and return a mask of the blocks to keep.

    A likely block needs one good neighbour, a heading needs one after it, and a short block needs one on each side.
    """
    labels = list(labels)
    # Headings before the article's headline are site-level headings.
    first_good = labels.index(BlockLabel.GOOD) if BlockLabel.GOOD in labels else 0
    article_start = (
        first_good if first_good and blocks[first_good].place.heading == 1 else 0
    )
    for index, (prev_label, next_label) in enumerate(
        _find_nearest_decided_labels(labels)
    ):
        if labels[index] is BlockLabel.LIKELY:
            labels[index] = (
                BlockLabel.GOOD
                if BlockLabel.GOOD in (prev_label, next_label)
                else BlockLabel.BAD
            )
        elif (
            labels[index] is BlockLabel.SHORT
            and blocks[index].place.heading
            and next_label is BlockLabel.GOOD
        ):
            if (
                index >= article_start
                or blocks[index].place.article
                == blocks[article_start].place.article
                != 0
            ):
                labels[index] = BlockLabel.GOOD
    return [
        label is BlockLabel.GOOD
        or label is BlockLabel.SHORT
        and neighbours == (BlockLabel.GOOD, BlockLabel.GOOD)
        for label, neighbours in zip(
            labels, _find_nearest_decided_labels(labels), strict=True
        )
    ]


def _find_nearest_decided_labels(
    labels: Sequence[BlockLabel],
) -> list[tuple[BlockLabel, BlockLabel]]:
    """Return the nearest good or bad label before and after each block. Page boundaries count as bad."""

    def forward_fill(ordered_labels: Iterable[BlockLabel]) -> list[BlockLabel]:
        decided = (BlockLabel.GOOD, BlockLabel.BAD)
        boundary = BlockLabel.BAD
        return list(
            accumulate(
                ordered_labels,
                lambda prev, label: label if label in decided else prev,
                initial=boundary,
            )
        )[:-1]

    return list(
        zip(forward_fill(labels), reversed(forward_fill(reversed(labels))), strict=True)
    )

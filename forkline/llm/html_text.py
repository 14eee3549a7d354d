"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikálek 2011).

The first pass classifies each block independently by link density, length and stop-word density. The
second resolves ambiguous blocks from their nearest good or bad neighbours. Both passes use the markup:
menus, ads and other boilerplate are rejected up front, and the boundaries of an explicitly marked
article count as good neighbours, so that its short first and last lines are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, count, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from forkline.llm.batches import make_text_udf, with_struct_fields
from forkline.llm.html_blocks import HEADINGS, Block, Region, Role, segment
from forkline.llm.words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"

_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Densities are fractions of a block's characters (links) or words (stop words).
    """

    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> str:
        if in_article and block.tag == "h1":
            return SHORT
        if block.link_density > (
            self.max_link_density_in_article if in_article else self.max_link_density
        ):
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split(" ")
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return (
            NEARLY_GOOD
            if stop_density >= self.low_stop_density
            or in_article
            or block.tag in _PROSE_TAGS
            else BAD
        )


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules(), html_col: str = "html"
) -> DataFrame:
    """Add each page's main `text`, its length `n_chars`, `n_blocks` and `n_kept_blocks`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Pages are parsed in full, however long or malformed. Null or empty
    pages, and pages with no main text, yield an empty string. Duplicate rows are preserved.
    """

    def extract(batch: pa.Array) -> Sequence:
        results = [extract_main_blocks(page, rules) for page in batch.to_pylist()]
        texts = ["\n".join(blocks) for blocks, _ in results]
        return (
            texts,
            list(map(len, texts)),
            [total for _, total in results],
            [len(blocks) for blocks, _ in results],
        )

    schema = "text string, n_chars long, n_blocks long, n_kept_blocks long"
    return with_struct_fields(pages_df, make_text_udf(extract, schema)(html_col))


def extract_main_blocks(
    html: str, rules: BlockRules = BlockRules()
) -> tuple[list[str], int]:
    """Return the texts of a page's main content blocks and its total block count."""
    blocks, regions = segment(html)
    boilerplate_mask, article_mask, is_marked = _analyze_layout(blocks, regions, rules)
    article_indices = [
        i for i in range(len(blocks)) if article_mask[i] and not boilerplate_mask[i]
    ]
    article_blocks = [blocks[i] for i in article_indices]
    main_indices = set(
        compress(
            article_indices,
            _resolve_ambiguous_blocks(
                article_blocks,
                [rules.classify(block, True) for block in article_blocks],
                in_article=True,
            ),
        )
    )
    if not is_marked:
        resolved_mask = map(max, boilerplate_mask, article_mask)
        labels = [
            BAD if resolved else rules.classify(block, False)
            for block, resolved in zip(blocks, resolved_mask)
        ]
        main_indices.update(
            compress(
                count(),
                _resolve_ambiguous_blocks(
                    blocks,
                    labels if main_indices else _ensure_good_block(blocks, labels),
                    False,
                ),
            )
        )
    return [blocks[i].text for i in sorted(main_indices)], len(blocks)


def _ensure_good_block(blocks: list[Block], labels: list[str]) -> list[str]:
    """Promote the longest `NEARLY_GOOD` block to `GOOD` if the page has no `GOOD` block."""
    if GOOD in labels or NEARLY_GOOD not in labels:
        return labels
    longest_index = max(
        range(len(blocks)),
        key=lambda i: (labels[i] == NEARLY_GOOD, len(blocks[i].text)),
    )
    return [*labels[:longest_index], GOOD, *labels[longest_index + 1 :]]


def _resolve_ambiguous_blocks(
    blocks: list[Block], labels: list[str], in_article: bool
) -> list[bool]:
    """Return a mask of the blocks to keep, resolving ambiguous ones from their nearest good or bad neighbours.

    A short non-prose block outside the article needs good neighbours on both sides. Other ambiguous blocks need one.
    """

    def forward_fill(sequence: Iterable[str]) -> list[str]:
        boundary = GOOD if in_article else BAD
        return list(
            accumulate(
                sequence,
                lambda prev, label: label if label in (GOOD, BAD) else prev,
                initial=boundary,
            )
        )[1:]

    keep_mask = []
    for block, label, *neighbours in zip(
        blocks, labels, forward_fill(labels), reversed(forward_fill(reversed(labels)))
    ):
        needs_both_neighbours = (
            label == SHORT and not in_article and block.tag not in _PROSE_TAGS
        )
        keep_mask.append(
            BAD not in neighbours if needs_both_neighbours else GOOD in neighbours
        )
    return keep_mask


class _PrefixSums:
    """Prefix sums of a per-block value, for constant-time sums over any region."""

    def __init__(self, values: Iterable[float]) -> None:
        self._before = list(accumulate(values, initial=0))
        self.overall = self._before[-1]

    def __call__(self, region: Region) -> float:
        return self._before[region.stop] - self._before[region.start]


def _build_coverage_mask(regions: Iterable[Region], block_count: int) -> list[bool]:
    deltas = [0] * (block_count + 1)
    for region in regions:
        deltas[region.start] += 1
        deltas[region.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _analyze_layout(
    blocks: list[Block], regions: list[Region], rules: BlockRules
) -> tuple[list[bool], list[bool], bool]:
    """Return per-block exclusion and article masks, and whether the markup explicitly marks the article.

    A marked article contains all the main text. Otherwise the article is the smallest element with the
    page's title and most of its prose, unless it has a link list, and good blocks outside it are kept too.
    """

    def get_regions(*roles: Role) -> list[Region]:
        return [region for region in regions if region.role in roles]

    non_link_chars = [len(block.text) * (1 - block.link_density) for block in blocks]
    title_counts = _PrefixSums(block.tag == "h1" for block in blocks)
    char_counts = _PrefixSums(non_link_chars)
    main_region = max(get_regions(Role.MAIN), key=char_counts, default=None)

    def is_page_wrapper(region: Region) -> bool:
        """Return whether the region wraps the whole page, as a form or a `has-sidebar` element may."""
        contains_main = (
            main_region is not None
            and region.start <= main_region.start
            and main_region.stop <= region.stop
        )
        return contains_main or (
            title_counts(region) > 0 and 2 * char_counts(region) > char_counts.overall
        )

    suspect_regions = [
        region for region in get_regions(Role.SUSPECT) if not is_page_wrapper(region)
    ]
    # Per the HTML standard, an article nested in the titled article is a user comment on it.
    titled_mask = _build_coverage_mask(
        filter(title_counts, get_regions(Role.ARTICLE)), len(blocks)
    )
    comment_regions = [
        region
        for region in get_regions(Role.ARTICLE)
        if titled_mask[region.start] and not title_counts(region)
    ]
    boilerplate_mask = _build_coverage_mask(
        get_regions(Role.FURNITURE) + suspect_regions + comment_regions, len(blocks)
    )
    header_mask = _build_coverage_mask(get_regions(Role.HEADER), len(blocks))
    prose_chars = [
        0 if is_boilerplate or in_header else size
        for size, is_boilerplate, in_header in zip(
            non_link_chars, boilerplate_mask, header_mask
        )
    ]

    # Teasers are also marked as articles. Prefer the one with the page's title, then one with most of its prose.
    prose_sums = _PrefixSums(prose_chars)
    article_mask = _build_coverage_mask(
        filter(prose_sums, filter(title_counts, get_regions(Role.ARTICLE))), len(blocks)
    )
    for role in (Role.ARTICLE, Role.MAIN, Role.CONTENT):
        if not any(article_mask):
            role_mask = _build_coverage_mask(get_regions(role), len(blocks))
            if 2 * sum(compress(prose_chars, role_mask)) > prose_sums.overall:
                article_mask = _extend_to_headline(blocks, role_mask, prose_chars)
    is_marked = any(article_mask)
    if not is_marked:
        link_block_counts = _PrefixSums(
            block.link_density > rules.max_link_density and not is_boilerplate
            for block, is_boilerplate in zip(blocks, boilerplate_mask)
        )
        candidates = (
            region
            for region in regions
            if title_counts(region) and 2 * prose_sums(region) > prose_sums.overall
        )
        article_mask = _build_coverage_mask(
            (
                region
                for region in islice(candidates, 1)
                if link_block_counts(region) < 2
            ),
            len(blocks),
        )

    # Exclude header blocks, except for headings in the article's own header.
    excluded_mask = [
        is_boilerplate or (in_header and not (in_article and block.tag in HEADINGS))
        for block, is_boilerplate, in_header, in_article in zip(
            blocks, boilerplate_mask, header_mask, article_mask
        )
    ]
    return excluded_mask, article_mask, is_marked


def _extend_to_headline(
    blocks: list[Block], article_mask: list[bool], prose_chars: list[float]
) -> list[bool]:
    """Add the last prose block before the article to the mask if it is an `h1`."""
    prev_index = max(
        compress(range(article_mask.index(True)), prose_chars), default=None
    )
    return [
        in_article or (i == prev_index and blocks[i].tag == "h1")
        for i, in_article in enumerate(article_mask)
    ]

"""Detect pages of a site that contain the same article, ignoring surrounding menus, adverts and comments.

Content shared by duplicate pages is not evidence of a template, so each group of duplicates counts as one page.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import chain

from shelfcast.llm.html_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Path,
    TextBlock,
    Token,
    is_content_candidate,
    find_content_wrappers,
)

HEADLINE_TAGS = ("h1", "h2")
# A lower-ranked heading overrides a shared one as the headline if it has over this many times as much body text.
OWN_HEADLINE_FACTOR = 3
# Minimum distinct values across pages for a layout position to be an article slot rather than a notice with a variant.
MIN_SLOT_VALUES = 3


def assign_article_ids(pages: Sequence[Sequence[Token]]) -> list[int]:
    """Return an article ID for each page, shared by duplicates. The pages must be parsed under the same root."""
    paths = {
        token.path if isinstance(token, TextBlock) else token
        for tokens in pages
        for token in tokens
    }
    wrappers = find_content_wrappers(paths)
    layout_ids = {}
    # Ignore digits when comparing paths, as they may be article-specific.
    layout_id_by_path = {
        path: layout_ids.setdefault(
            tuple((node.tag, node.stem) for node in lineage), len(layout_ids)
        )
        for path in paths
        if is_content_candidate(lineage := path.lineage(), wrappers)
    }
    page_blocks = [
        [t for t in tokens if isinstance(t, TextBlock) and t.path in layout_id_by_path]
        for tokens in pages
    ]
    page_values = [defaultdict(list) for _ in pages]
    for values, blocks in zip(page_values, page_blocks):
        for block in filter(_is_body_text, blocks):
            values[layout_id_by_path[block.path]].append(block.words)
    distinct_values = {
        (layout_id, tuple(words))
        for values in page_values
        for layout_id, words in values.items()
    }
    counts_by_layout = Counter(layout_id for layout_id, _ in distinct_values)
    distinct_counts = {
        path: counts_by_layout[layout_id]
        for path, layout_id in layout_id_by_path.items()
    }

    article_ids, bodies = list(range(len(pages))), [
        _extract_body_blocks(tokens, distinct_counts) for tokens in pages
    ]
    for group in chain(
        _group_equal_sequences(pages),
        _group_by_headline(page_blocks, distinct_counts),
        _group_equal_sequences(bodies),
    ):
        if len(ids_to_merge := {article_ids[page] for page in group}) > 1:
            article_ids = [
                min(ids_to_merge) if article_id in ids_to_merge else article_id
                for article_id in article_ids
            ]
    return article_ids


def _group_by_headline(
    page_blocks: Sequence[Sequence[TextBlock]], distinct_counts: Mapping[Path, int]
) -> Iterator[Collection[int]]:
    """Return groups of pages that share a headline and body text, neither of which appears on other pages."""
    pages_by_text = defaultdict(set)
    for page, blocks in enumerate(page_blocks):
        for block in blocks:
            pages_by_text[block.path.tag, block.words].add(page)
    pages_by_text = {key: frozenset(group) for key, group in pages_by_text.items()}
    pages_with_headline = frozenset().union(
        *(group for (tag, _), group in pages_by_text.items() if tag in HEADLINE_TAGS)
    )

    votes = Counter()
    for blocks in page_blocks:
        # Count the body text characters exclusive to each page group, at positions whose content varies across pages.
        slot_chars = Counter()
        for block in filter(_is_body_text, blocks):
            slot_chars[pages_by_text[block.path.tag, block.words]] += block.n_plain * (
                distinct_counts[block.path] > 1
            )
        groups = [
            pages_by_text[tag, block.words]
            for tag in HEADLINE_TAGS
            for block in blocks
            if block.path.tag == tag
        ]
        # Treat a heading shared by all pages with a headline as the site name.
        groups = [
            group
            for group in groups
            if group != pages_with_headline and (group in slot_chars or len(group) == 1)
        ]
        if groups:
            top_group = groups[0]
            subgroup_chars = (
                slot_chars[group] for group in groups if group < top_group
            )
            votes[top_group] += (
                max(subgroup_chars, default=0)
                <= OWN_HEADLINE_FACTOR * slot_chars[top_group]
            )
    return (group for group, count in votes.items() if 2 * count > len(group))


def _extract_body_blocks(
    tokens: Sequence[Token], distinct_counts: Mapping[Path, int]
) -> list[str]:
    """Return the text blocks of the largest slot near the headline, used to match retitled or untitled duplicates."""
    start_positions = {}
    slots = defaultdict(list)
    headline_containers = defaultdict(set)
    for position, token in enumerate(tokens):
        if isinstance(token, Path):
            start_positions[token] = position
        elif token.path.tag in HEADLINE_TAGS and token.path in distinct_counts:
            headline_containers[token.path.tag].add(_find_container(token.path))
        elif (
            _is_body_text(token)
            and distinct_counts.get(token.path, 0) >= MIN_SLOT_VALUES
        ):
            slots[token.path, start_positions.get(_find_container(token.path))].append(
                token
            )
    containers = headline_containers["h1"] or headline_containers["h2"]
    candidates = (
        blocks
        for (path, _), blocks in slots.items()
        if not containers or not containers.isdisjoint(path.lineage())
    )
    return [
        block.words
        for block in max(
            candidates,
            key=lambda blocks: sum(block.n_plain for block in blocks),
            default=[],
        )
    ]


def _find_container(path: Path) -> Path:
    while path.tag not in CONTAINER_TAGS:
        path = path.parent
    return path


def _group_equal_sequences(sequences: Sequence[Sequence]) -> Iterator[Collection[int]]:
    """Return the indices at which each distinct non-empty sequence occurs."""
    groups = defaultdict(list)
    for index, sequence in enumerate(sequences):
        groups[tuple(sequence)].append(index)
    return (group for sequence, group in groups.items() if sequence)


def _is_body_text(text: TextBlock) -> bool:
    return text.n_plain > 0 and text.path.tag not in HEADING_TAGS

"""Infer the template of a site's pages from token equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence count on every page form an equivalence class. Classes that are large, frequent,
consistently ordered and properly nested rarely arise by chance, so they are treated as the template. Similar
elements with different roles are differentiated first, because their combined counts would obscure the classes.
Support is counted over distinct articles, so duplicating an article does not make it part of the template.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from shelfcast.llm.html_copies import assign_article_ids
from shelfcast.llm.html_outline import Path, TextBlock, Token

MIN_PAGES, MIN_PAGE_SHARE = 3, 0.1
MIN_CLASS_SIZE = 2
MIN_RECORD_ELEMENTS = 3


@dataclass
class Template:
    """The `tokens` of all valid classes. `records` holds the elements of repeating classes, such as user comments."""

    tokens: set[Token] = field(default_factory=set)
    records: set[Path] = field(default_factory=set)


def differentiate_roles(
    pages: Sequence[Sequence[Token]], article_ids: Sequence[int]
) -> list[list[Token]]:
    """Rebuild the pages with a separate path for each layout role. `article_ids` has one entry per page.

    Digits in a name are kept unless the name is specific to one article, as in "post-17". Articles and unnamed
    containers are distinguished by the tag of their first text block, which separates the column that starts with a
    heading from adjacent columns.
    """
    name_uses = {
        (t.name, article_id)
        for tokens, article_id in zip(pages, article_ids)
        for t in tokens
        if isinstance(t, Path)
    }
    min_articles = min(2, len(set(article_ids)))
    shared_names = {
        name
        for name, count in Counter(name for name, _ in name_uses).items()
        if count >= min_articles
    }
    root = Path()
    return [_assign_roles(tokens, shared_names, root) for tokens in pages]


def deduce_template(
    pages: Sequence[Sequence[Token]], article_ids: Sequence[int] | None = None
) -> Template:
    """Infer the template of pages parsed under a shared root. The result is empty if there are too few pages."""
    unique_pages = dict(
        zip(map(tuple, pages), article_ids or assign_article_ids(pages))
    )
    positions = [_index_token_positions(tokens) for tokens in unique_pages]
    template = Template()
    accepted = [[] for _ in positions]
    for vector, members in _find_frequent_classes(
        positions, list(unique_pages.values())
    ):
        page_occurrences = {
            page: list(zip(*(positions[page][token] for token in members)))
            for page, _ in vector
        }
        if all(
            _is_valid_class(occurrences, accepted[page])
            for page, occurrences in page_occurrences.items()
        ):
            template.tokens.update(members)
            for page, occurrences in page_occurrences.items():
                accepted[page] = sorted(
                    [
                        *accepted[page],
                        *(pos for occurrence in occurrences for pos in occurrence),
                    ]
                )
            elements = [token for token in members if isinstance(token, Path)]
            if len(elements) >= MIN_RECORD_ELEMENTS and any(
                count > 1 for _, count in vector
            ):
                template.records.update(elements)
    return template


def _assign_roles(
    tokens: Sequence[Token], shared_names: set[str], root: Path
) -> list[Token]:
    next_text_tags = [""]
    for token in reversed(tokens):
        next_text_tags.append(
            token.path.tag if isinstance(token, TextBlock) else next_text_tags[-1]
        )

    path_map, role_tokens = {}, []
    for token, next_text_tag in zip(tokens, reversed(next_text_tags)):
        if isinstance(token, TextBlock):
            role_tokens.append(
                TextBlock(path_map.get(token.path, root), token.words, token.n_plain)
            )
        else:
            name = token.name if token.name in shared_names else token.stem
            role = (
                next_text_tag
                if token.tag == "article" or (token.tag in ("div", "td") and not name)
                else ""
            )
            parent = path_map.get(token.parent, root)
            path_map[token] = parent.child(
                token.tag, name, token.is_furniture, token.is_suspect, role
            )
            role_tokens.append(path_map[token])
    return role_tokens


def _index_token_positions(tokens: Sequence[Token]) -> dict[Token, list[int]]:
    positions = defaultdict(list)
    for position, token in enumerate(tokens):
        positions[token].append(position)
    return positions


def _find_frequent_classes(
    positions: Sequence[dict[Token, list[int]]], article_ids: Sequence[int]
) -> list[tuple[tuple, list[Token]]]:
    """Return the occurrence vector, as (page, count) pairs, and tokens of each frequent class, outermost first.

    A class must contain an element: text blocks that merely co-occur are shared content. Duplicates of an article
    count once toward support, unless the class occurs a different number of times in them, as user comments may.
    """
    vectors = defaultdict(list)
    classes = defaultdict(list)
    for page, token_index in enumerate(positions):
        for token, token_positions in token_index.items():
            vectors[token].append((page, len(token_positions)))
    n_articles = len(set(article_ids))
    min_support = max(min(MIN_PAGES, n_articles), MIN_PAGE_SHARE * n_articles)
    for token, vector in vectors.items():
        if (
            len(vector) >= MIN_PAGES
            and len({(article_ids[page], count) for page, count in vector})
            >= min_support
        ):
            classes[tuple(vector)].append(token)
    candidates = [
        (vector, members)
        for vector, members in classes.items()
        if len(members) >= MIN_CLASS_SIZE
        and not all(isinstance(token, TextBlock) for token in members)
    ]
    return sorted(
        candidates,
        key=lambda entry: (
            -len(entry[0]),
            sum(dict(entry[0]).values()),
            -len(entry[1]),
        ),
    )


def _is_valid_class(
    occurrences: Sequence[Sequence[int]], accepted: Sequence[int]
) -> bool:
    """Check that a class is ordered on a page and each occurrence fits in one gap between `accepted` positions."""
    positions = [pos for occurrence in occurrences for pos in occurrence]
    is_nested = all(
        bisect_left(accepted, span[0]) == bisect_left(accepted, span[-1])
        for span in occurrences
    )
    return is_nested and positions == sorted(positions)

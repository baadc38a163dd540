"""Tests for main text extraction, using synthetic pages built around known articles."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm.html_extraction import (
    MAX_COHORT_CHARS,
    extract_main_text,
    extract_cohort_texts,
)
from shelfcast.llm.html_outline import Path, TextBlock, parse_outline
from shelfcast.llm.html_template import deduce_template
from tests.llm.corpora import LONG_TEXT, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>var p = "</p>";</script></head><body>
        <header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">We use cookies.</div><main><article>
        <header><h1>{title}</h1></header>{first}<div class="ad">{advert}</div>{rest}<footer>{advert}</footer></article>
        <section id="comments">{comments}</section><form><p>{advert}</p></form></main><aside>{advert}</aside>""",
    "named": """<body class="has-sidebar"><form><div id="header">{menu}</div><div class="post post-{seed}">
        <h1>{title}</h1><div class="entry">{first}{rest}</div></div><div class="sidebar"><p>{advert}</p></div>
        <div class="comments">{comments}</div></form></body>""",
    "opaque": """<div class="qa">{menu}</div><div class="qb"><p>{fixed}</p></div><div class="qc">{advert}</div>
        <div class="qd"><h1>{title}</h1>{first}<div>Please support our work.</div>{rest}{menu}<p>All rights ours.</p>
        </div><div class="qe"><h3>Readers write</h3>{comments}</div>""",
    "table": """<table><tr><td class="l">{menu}<td class="m"><h1>{title}</h1>{first}{rest}<td class="r">{advert}
        </table><div>{fixed}</div>""",
    "unnamed": """<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><div><p>{advert}</p></div>
        <div>All rights ours.</div>""",
    "unnamed cells": "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}<tr><td>All rights ours.",
    "numbered": """<div class="k1">{menu}</div><div class="k2"><h1>{title}</h1>{first}{rest}</div>
        <div class="k3"><p>{advert}</p></div><div class="k4"><h3>Readers write</h3>{comments}</div>""",
    "own number": """<div id="post-{seed}"><h1>{title}</h1>{first}<p>Please support our work.</p>{rest}</div>
        <div><p>{advert}</p></div>""",
    "lead": """<div class="qa"><h1>{title}</h1><div class="qb">{first}</div><div class="qc">{rest}</div></div>
        <div class="qd">{advert}</div>""",
    "interrupted": """<div class="qa"><h1>{title}</h1></div><div class="part1">{first}</div>
        <div class="ad">{advert}</div><div class="part2">{rest}</div>""",
    "labelled boxes": """<article><h1>{title}</h1>{first}<div class="qa"><p>From our partners</p><p>{advert}</p></div>
        {rest}<div class="qb"><h3>Readers write</h3>{comments}</div></article>""",
    "appended records": '<article><h1>{title}</h1>{first}{rest}<div class="qa">{comments}</div></article>',
    "counted label": """<article><h1>{title}</h1>{first}{rest}<div class="qa"><h3>{seed} responses</h3>{comments}
        </div></article>""",
    "listed comments": """<article><h1>{title}</h1>{first}{rest}<section><h3>Readers write</h3><ol>
        <li>{advert} {fixed}<li>{fixed} {advert}</ol></section></article>""",
    "headed wrapper": """<div class="qa"><div class="qb">{advert}</div><h1>{title}</h1>
        <div class="qc">{first}{rest}</div><div class="qd"><p>{advert}</p></div></div>""",
    "numbered parts": '<div class="qa"><h2>{title}</h2><div id="p1">{first}</div><div id="p2">{rest}</div></div>',
    "lesser headline": '<h1>Site</h1><div class="qa"><h2>{title}</h2><div class="qb">{first}{rest}</div></div>',
    "teasers": """<main><article><h1>{title}</h1>{first}{rest}</article><article><h3>More</h3><p>{advert}</article>
        <article><h3>Next</h3><p>{advert}</article></main>""",
    "entry header": """<article><header class="entry-header"><h2>{title}</h2></header>
        <div class="c3ad9">{first}{rest}</div></article>""",
    "camel case": """<article><h1>{title}</h1>{first}<div class="adSlot">{advert}</div>{rest}
        <div id="userComments"><p>{advert}</p></div></article>""",
}


def make_page(
    layout: str, seed: int, blocks: list[str] | None = None
) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title, *paragraphs = blocks or [
        generate_text(seed * 10 + n, 25 if n else 5) for n in range(2 + seed % 4)
    ]
    comment = '<div class="c"><div class="who">{}</div><p>{}</p></div>'
    html = LAYOUTS[layout].format(
        seed=seed,
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
        menu=f'<ul><li><a href="/">Home</a><li><a href="/{seed}">{generate_text(seed + 500, 3)}</a></ul>',
        advert=generate_text(seed + 600, 12),
        fixed=generate_text(700, 300),
        comments="".join(
            comment.format(
                generate_text(seed + n, 1), generate_text(seed * 9 + n + 800, 60)
            )
            for n in range(seed % 5)
        ),
    )
    return html, " ".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    htmls, articles = zip(*(make_page(layout, seed) for seed in range(12)))
    assert extract_cohort_texts(htmls) == list(articles)


@pytest.mark.parametrize(
    "layout", ["semantic", "named", "unnamed", "unnamed cells", "teasers", "camel case"]
)
def test_single_page_falls_back_to_markup_heuristics(layout):
    html, article = make_page(layout, 3)
    assert extract_cohort_texts([html]) == [article]


@pytest.mark.parametrize(
    "record",
    [
        "<div><h2>{}</h2><p>{}</p></div>",
        "<table><tr><th>{}<td>{}</table>",
        "<div><div><p>{} {}</p></div></div>",
    ],
    ids=["sections", "tables", "wrapped paragraphs"],
)
def test_preserves_repeated_structure_at_end_of_article(record):
    htmls, articles = [], []
    for seed in range(8):
        title, lead, *blocks = [
            generate_text(seed * 20 + n, 40 if n % 2 else 3)
            for n in range(4 + 2 * (seed % 3))
        ]
        records = "".join(map(record.format, blocks[::2], blocks[1::2]))
        htmls.append(
            f'<article><h1>{title}</h1><p>{lead}</p><div class="qa">{records}</div></article>'
        )
        articles.append(" ".join([title, lead, *blocks]))
    assert extract_cohort_texts(htmls) == articles


def test_preserves_shared_lines_and_duplicate_articles():
    shared = [
        [
            generate_text(seed, 4),
            "A common line." if seed else "Another.",
            generate_text(seed + 50, 30),
        ]
        for seed in range(8)
    ]
    for articles in (shared, [shared[1]] * 8):
        htmls, expected = zip(
            *(
                make_page("semantic", seed, blocks)
                for seed, blocks in enumerate(articles)
            )
        )
        assert extract_cohort_texts(htmls) == list(expected)


def test_heavily_duplicated_article_does_not_truncate_other_articles():
    duplicate_blocks = [generate_text(1, 5), generate_text(2, 40), generate_text(3, 40)]
    for layout in ("semantic", "named"):
        htmls, articles = zip(
            *(
                make_page(layout, seed, duplicate_blocks if seed % 3 else None)
                for seed in range(12)
            )
        )
        assert extract_cohort_texts(htmls) == list(articles)


def make_duplicate_page(
    layout: str, seed: int, unique_element: str, title: str = "Haro kimu"
) -> tuple[str, str]:
    """Build a page around a fixed article with an element that other articles lack; `seed` varies the boilerplate."""
    html, article = make_page(
        layout,
        seed,
        [title, generate_text(9001, 40), "Kato rimu", generate_text(9002, 40)],
    )
    old, new = {
        "table": ("<p>Kato rimu", "<table><tr><th>Kato<td>rimu</table>"),
        "quotation": ("<p>Kato rimu", "<blockquote>Kato rimu</blockquote>"),
        "post id": (f"post-{seed}", "post-17"),
    }[unique_element]
    return html.replace(old, new), article


@pytest.mark.parametrize("own", ["table", "quotation", "post id"])
@pytest.mark.parametrize(("n_copies", "n_others"), [(3, 1), (3, 27), (7, 57), (40, 24)])
def test_duplicate_article_with_unique_element_is_not_boilerplate(
    own, n_copies, n_others
):
    for layout in (
        "semantic",
        "named",
        "opaque",
        "unnamed",
        "numbered",
        "own number",
        "labelled boxes",
        "teasers",
    ):
        pages = [make_duplicate_page(layout, seed, own) for seed in range(n_copies)]
        htmls, articles = zip(
            *pages, *(make_page(layout, 100 + seed) for seed in range(n_others))
        )
        assert extract_cohort_texts(htmls) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "opaque", "unnamed", "teasers"])
def test_duplicates_with_different_titles_are_not_boilerplate(layout):
    pages = [
        make_duplicate_page(layout, seed, "table", generate_text(seed, 5))
        for seed in range(4)
    ]
    htmls, articles = zip(*pages, *(make_page(layout, 100 + seed) for seed in range(8)))
    assert extract_cohort_texts(htmls) == list(articles)


@pytest.mark.parametrize("layout", ["unnamed", "lead", "headed wrapper"])
def test_preserves_full_article_when_host_has_only_duplicates(layout):
    htmls, articles = zip(
        *(make_duplicate_page(layout, seed, "table") for seed in range(8))
    )
    assert extract_cohort_texts(htmls) == list(articles)


def test_notice_on_subset_of_pages_is_removed_as_boilerplate():
    notice = f'<div class="qz"><h2>On sport</h2><p>{generate_text(9003, 200)}</p></div>'
    htmls, articles = zip(*(make_page("own number", seed) for seed in range(12)))
    with_notice = [html.replace("</h1>", f"</h1>{notice}") for html in htmls[:5]]
    assert extract_cohort_texts([*with_notice, *htmls[5:]]) == list(articles)


def test_template_excludes_inconsistently_ordered_blocks():
    def get_template_texts(orders):
        root = Path()
        blocks = {
            "a": '<div class="a">One</div>',
            "b": '<div class="b">Two</div>',
            "-": "",
        }
        pages = [
            parse_outline(f"<p>{n}</p>" + "".join(map(blocks.get, order)), root)
            for n, order in enumerate(orders)
        ]
        return {
            token.words
            for token in deduce_template(pages).tokens
            if isinstance(token, TextBlock)
        }

    assert get_template_texts(["ab", "ab", "ab", "-"]) == {"One", "Two"}
    assert get_template_texts(["ab", "ba", "ab", "-"]) == set()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><p>a &amp;lt; b&#33; &eacute;\n\t c<br>d</p><p>un<b>brok</b>en",
            "a &lt; b! é c d unbroken",
        ),
        (
            "<ARTICLE><P title='a>b'>1 < 2<!-- <p>no</p> --><style>p{}</style></ARTICLE>",
            "1 < 2",
        ),
        (
            "<article><p>see <a href=x>this</a><ul><li>one<li>two</ul><p hidden>no</p>",
            "see this one two",
        ),
        ("<article><p>cut off <a hre", "cut off"),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("just text", "just text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=[
        "entities",
        "markup",
        "lists",
        "truncated",
        "no article",
        "plain",
        "deep",
        "huge entity",
    ],
)
def test_single_page_edge_cases(html, text):
    assert extract_cohort_texts([html]) == [text]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                '<p> </p> <div> </div> <h1> <article> <li> <td> <a < > " = x'.split()
            )
        )
    )
)
def test_handles_arbitrary_malformed_html(pages):
    assert len(extract_cohort_texts([" ".join(parts) for parts in pages])) == len(pages)


def test_splits_hosts_into_cohorts_and_handles_edge_cases(spark):
    hosts = ["opaque"] * 60 + ["table"] * 6 + ["semantic"]
    cases = [
        (seed, f"https://{host}.example.com:80/{seed}", *make_page(host, seed))
        for seed, host in enumerate(hosts)
    ]
    cases += [
        cases[0],
        (100, None, None, ""),
        (101, "::", "", ""),
        (None, None, f"<p>{LONG_TEXT}", LONG_TEXT),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    actual = [
        tuple(row) for row in extract_main_text(pages_df, pages_per_cohort=20).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        [(page_id, url, text) for page_id, url, _, text in cases], key=str
    )


@pytest.mark.parametrize(
    ("seeds", "huge"),
    [(range(6), 0), (range(6), 3), (range(6), 4), ([0, 1, 2, 3, 4, 4, 4], 3)],
    ids=["first page", "two left", "one left", "repeats left"],
)
def test_template_applies_to_all_pages_of_host_with_oversized_page(spark, seeds, huge):
    padding = {huge: f"<!--{' ' * MAX_COHORT_CHARS}-->"}
    rows = [
        (
            seed,
            f"https://example.com/{seed}",
            make_page("opaque", seed)[0] + padding.get(seed, ""),
        )
        for seed in seeds
    ]
    actual = (
        extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (seed, make_page("opaque", seed)[1]) for seed in seeds
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        extract_main_text(create_local_dataframe(spark, [], PAGE_SCHEMA)).collect()
        == []
    )

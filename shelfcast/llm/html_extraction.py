"""Extract the main text of web pages by inferring the template shared by each host's pages.

Each host's pages are hash-partitioned into cohorts of bounded size, so every page contributes to inference and hosts
of any size can be processed. The variable parts of a cohort's template are its slots. The article is the element
whose slots contain the most body text across the cohort, expanded to the element that starts with its headline.
Template text, boxes with a template label, trailing records, link lists and anything marked as boilerplate are then
removed. Cohorts with too few pages have no template, so extraction falls back on each page's own text and markup.
Pages that contain the same article count as one.

Edge cases: null html is treated as an empty page, and a page with no article produces empty text. Long or malformed
pages are parsed in full. Every input row produces an output row, including duplicates and rows with null ids. Pages
with no host are treated as one site. Ties between elements go to the first. Empty input produces empty output. Other
columns are ignored.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import Batches
from shelfcast.llm.corpus import materialize_for_join, text_or_empty
from shelfcast.llm.html_copies import assign_article_ids
from shelfcast.llm.html_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Path,
    TextBlock,
    Token,
    is_content_candidate,
    parse_outline,
    find_content_wrappers,
)
from shelfcast.llm.html_template import MIN_PAGES, deduce_template, differentiate_roles

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
MAX_COHORT_CHARS = 16 << 20
# Minimum mean pages per cohort when splitting a host by size. With fewer, hash partitioning would isolate some pages.
MIN_MEAN_COHORT = 32
# Scoring weights for text in a repeated record, and for text in an <article> or an element with a headline.
RECORD_WEIGHT, ARTICLE_WEIGHT = 0.1, 10.0
# A similar sibling element continues the article if it has at least this fraction of the article's body text.
CONTINUATION_RATIO = 0.5
# Records with these tags are sections, tables or definitions that belong to the article.
ARTICLE_FIELDS = frozenset("dd dt h2 h3 td th".split())


def extract_main_text(pages: DataFrame, pages_per_cohort: int = 64) -> DataFrame:
    """Return page_id, url and `text` for each page, with the article's blocks joined by single spaces in page order."""
    host = F.regexp_extract(F.lower(text_or_empty("url")), HOST_PATTERN, 1)
    pages = pages.select(
        F.col("page_id").cast("long"), "url", text_or_empty("html"), host.alias("host")
    )
    n_by_count = F.ceil(F.count("*") / pages_per_cohort)
    n_by_size = F.least(
        F.ceil(F.sum(F.length("html")) / MAX_COHORT_CHARS),
        F.floor(F.count("*") / MIN_MEAN_COHORT),
    )
    cohort_counts = pages.groupBy("host").agg(
        F.greatest(n_by_count, n_by_size).alias("n_cohorts")
    )
    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("n_cohorts", F.lit(1)))

    def extract_partition(batches: Batches) -> Batches:
        schema = pa.schema(
            {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
        )
        for cohort in _iter_cohorts(
            (row for batch in batches for row in batch.to_pylist()),
            4 * pages_per_cohort,
        ):
            texts = extract_cohort_texts([row["html"] for row in cohort])
            results = (row | {"text": text} for row, text in zip(cohort, texts))
            for rows in batched(
                results, 1 + MAX_COHORT_CHARS // max(1, *map(len, texts))
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        pages.join(
            materialize_for_join(cohort_counts.filter("n_cohorts > 1"), "large-hosts"),
            "host",
            "left",
        )
        .select("page_id", "url", "html", F.xxhash64("host", salt).alias("cohort"))
        .repartition("cohort")
        .sortWithinPartitions("cohort", "page_id")
        .mapInArrow(extract_partition, "page_id long, url string, text string")
    )


def extract_cohort_texts(htmls: Sequence[str]) -> list[str]:
    """Extract the main text of each page in a cohort from a single host."""
    root, unique_htmls = Path(), dict.fromkeys(htmls)
    outlines = [parse_outline(html, root) for html in unique_htmls]
    article_ids = assign_article_ids(outlines)
    pages = differentiate_roles(outlines, article_ids)
    layout = _SiteLayout(pages, article_ids)
    text_by_html = {
        html: " ".join(block.words for block in layout.article(tokens))
        for html, tokens in zip(unique_htmls, pages)
    }
    return [text_by_html[html] for html in htmls]


def _iter_cohorts(rows: Iterable[dict], max_pages: int) -> Iterator[list[dict]]:
    """Yield each cohort's consecutive rows in chunks, merging a remainder too small for a template into the previous one."""
    for _, cohort_rows in groupby(rows, itemgetter("cohort")):
        previous = []
        chunk = []
        unique_htmls = {}
        n_chars = 0
        for row in cohort_rows:
            if len(chunk) == max_pages or (
                n_chars > MAX_COHORT_CHARS and len(unique_htmls) >= MIN_PAGES
            ):
                if previous:
                    yield previous
                previous = chunk
                chunk = []
                unique_htmls = {}
                n_chars = 0
            # Intern the HTML, since a chunk may buffer many duplicates before it has enough distinct pages.
            chunk.append(
                row | {"html": unique_htmls.setdefault(row["html"], row["html"])}
            )
            n_chars += len(row["html"])
        yield from (
            (previous, chunk)
            if previous and len(unique_htmls) >= MIN_PAGES
            else (previous + chunk,)
        )


class _SiteLayout:
    """The layout inferred from a cohort's pages: their template and the amount of slot text in each element."""

    def __init__(self, pages: Sequence[Sequence[Token]], article_ids: Sequence[int]):
        self._template = deduce_template(pages, article_ids)
        path_counts = [
            Counter(token for token in tokens if isinstance(token, Path))
            for tokens in pages
        ]
        self._n_pages = Counter(path for counts in path_counts for path in counts)
        self._repeated = {
            path
            for counts in path_counts
            for path, count in counts.items()
            if count > 1
        }
        blocks = [
            token
            for tokens in pages
            for token in tokens
            if isinstance(token, TextBlock)
        ]
        self._lineage = {
            path: path.lineage() for path in {block.path for block in blocks}
        }

        self._wrappers = find_content_wrappers(self._n_pages)
        self._is_content = {
            path: is_content_candidate(lineage, self._wrappers)
            for path, lineage in self._lineage.items()
        }
        self._holder = {
            path: next(filter(self._can_hold, lineage))
            for path, lineage in self._lineage.items()
        }

        blocks = [block for block in blocks if self._is_content[block.path]]
        self._fixed = self._template.tokens - self._shared_article(blocks)
        slots = [block for block in blocks if block not in self._fixed]
        slot_paths = {block.path for block in slots}
        self._headed = self._headed_by("h1", slot_paths)
        self._subheaded = (
            set()
            if any(path.tag == "h1" for path in slot_paths)
            else self._headed_by("h2", slot_paths)
        )
        self._threads = self._record_holders(slot_paths)
        self._boxes = self._labelled(pages) - self._wrappers
        self._is_record = {path: self._lies_in_record(path) for path in self._lineage}

        path_chars = Counter()
        self._slot_chars = Counter()
        self._chars_within = Counter()
        for block in slots:
            path_chars[block.path] += block.n_plain * (
                RECORD_WEIGHT if self._is_record[block.path] else 1
            )
        for path, n_chars in path_chars.items():
            self._slot_chars[self._holder[path]] += n_chars
            self._chars_within.update(dict.fromkeys(self._lineage[path], n_chars))

    def article(self, tokens: Sequence[Token]) -> list[TextBlock]:
        """Return the text blocks of the page's article, prepending the headline if it precedes the article."""
        slots = [
            t
            for t in tokens
            if isinstance(t, TextBlock)
            and self._is_content[t.path]
            and t not in self._fixed
        ]
        slots = [block for block in slots if not _is_link_list(block)]
        if not slots:
            return []
        elements = [
            token
            for token in tokens
            if isinstance(token, Path) and token in self._slot_chars
        ]
        top_candidate = max(
            dict.fromkeys([*(self._holder[block.path] for block in slots), *elements]),
            key=self._promise,
        )
        region = self._region_around(top_candidate)
        parts = self._parts(region)
        boxes = self._boxes.difference(top_candidate.lineage())
        lineages = {block.path: self._lineage[block.path] for block in slots}
        article_paths = {
            path
            for path, lineage in lineages.items()
            if boxes.isdisjoint(lineage) and parts.intersection(lineage)
        }
        article = [block for block in slots if block.path in article_paths]
        while article and self._is_appended(article[-1].path, top_candidate):
            article.pop()
        if region is not top_candidate and region.tag != "article":
            article = self._from_headline_to_core(article, top_candidate, region)
        if not article or any(block.path.tag == "h1" for block in article):
            return article
        return [
            block
            for block in slots[: slots.index(article[0])]
            if block.path.tag == "h1"
        ][-1:] + article

    def _promise(self, container: Path) -> float:
        lineage = container.lineage()
        n_signals = any(node.tag == "article" for node in lineage) + (
            not self._headed.isdisjoint(lineage)
        )
        return (
            self._slot_chars[container]
            / max(self._n_pages[container], 1)
            * ARTICLE_WEIGHT**n_signals
        )

    def _headed_by(self, tag: str, slot_paths: set[Path]) -> set[Path]:
        """Return the containers, other than <body> and <html>, that have their own `tag` heading and body text."""
        heading_containers = {
            self._holder[path] for path in slot_paths if path.tag == tag
        }
        prose_nodes = {
            node
            for path in slot_paths
            if path.tag not in HEADING_TAGS
            for node in self._lineage[path]
        }
        return {
            container
            for container in heading_containers & prose_nodes
            if container.tag not in ("body", "html")
        }

    def _region_around(self, top_candidate: Path) -> Path:
        """Return the nearest enclosing <article>, else the nearest element with a headline, else `top_candidate`."""
        lineage = top_candidate.lineage()
        headline_containers = (
            node for node in lineage if node in self._headed or node in self._subheaded
        )
        return next(
            (node for node in lineage if node.tag == "article"),
            next(headline_containers, top_candidate),
        )

    def _from_headline_to_core(
        self, blocks: list[TextBlock], top_candidate: Path, region: Path
    ) -> list[TextBlock]:
        """Trim minor leading and trailing blocks, since an element with a headline may wrap the whole page."""
        min_chars = CONTINUATION_RATIO * self._slot_chars[top_candidate]

        def is_main_content(path: Path) -> bool:
            container = self._holder[path]
            in_top_candidate = any(
                node.is_like(top_candidate) for node in self._lineage[path]
            )
            return (
                container is region
                or in_top_candidate
                or self._slot_chars[container] >= min_chars
            )

        main_indices = [
            i for i, block in enumerate(blocks) if is_main_content(block.path)
        ]
        return (
            blocks[main_indices[0] : main_indices[-1] + 1] if main_indices else blocks
        )

    def _parts(self, region: Path) -> set[Path]:
        """Return the region and any sibling elements that continue the article."""
        if region.tag == "article" or region.parent is None:
            return {region}
        siblings = filter(region.is_like, region.parent.children.values())
        return {
            node
            for node in siblings
            if self._chars_within[node]
            >= CONTINUATION_RATIO * self._chars_within[region]
        }

    def _labelled(self, pages: Sequence[Sequence[Token]]) -> set[Path]:
        """Return the elements that always start with their own template label, such as "Readers write"."""
        labelled, unlabelled = set(), set()
        for tokens in pages:
            seen = set()
            for block in (
                token
                for token in tokens
                if isinstance(token, TextBlock) and self._is_content[token.path]
            ):
                for node in takewhile(
                    lambda node: node not in seen, self._lineage[block.path]
                ):
                    seen.add(node)
                    is_label = (
                        block in self._fixed
                        and block.n_plain
                        and node is self._holder[block.path]
                    )
                    (labelled if is_label else unlabelled).add(node)
        return {
            node
            for node in labelled - unlabelled
            if node.tag not in ("article", "body", "html")
        }

    def _lies_in_record(self, path: Path) -> bool:
        """Return whether the path is inside a repeated template record or an entry of a labelled box."""
        lineage = self._lineage[path]
        container = self._holder[path]
        is_entry = any(
            node.tag in CONTAINER_TAGS or node.tag == "li"
            for node in lineage[: lineage.index(container)]
        )
        return (
            container in self._boxes and is_entry
        ) or not self._template.records.isdisjoint(lineage)

    def _record_holders(self, slot_paths: set[Path]) -> set[Path]:
        """Return the containers of multi-field records (e.g. name and comment), excluding tables and sections."""
        fields = defaultdict(list)
        for path in slot_paths & self._template.records:
            fields[self._holder[path]].append(path.tag)
        return {
            container
            for container, tags in fields.items()
            if len(tags) > 1 and ARTICLE_FIELDS.isdisjoint(tags)
        }

    def _is_appended(self, path: Path, top_candidate: Path) -> bool:
        """Return whether trailing text belongs to a record list separate from the article, such as a comment thread."""
        container = self._holder[path]
        is_separate_thread = (
            container in self._threads and container not in top_candidate.lineage()
        )
        return is_separate_thread and (
            self._is_record[path] or path.tag in HEADING_TAGS
        )

    def _can_hold(self, path: Path) -> bool:
        return path.tag in CONTAINER_TAGS and path not in self._repeated

    def _shared_article(self, blocks: Sequence[TextBlock]) -> set[TextBlock]:
        """Return the blocks of an article that was classified as template text because every page contains it.

        Looks for an <article>, a <main> or an element with a headline that consists mostly of template text.
        """
        template_chars, total_chars = Counter(), Counter()
        for block in blocks:
            total_chars[self._holder[block.path]] += block.n_plain
            template_chars[self._holder[block.path]] += block.n_plain * (
                block in self._template.tokens
            )
        h1_containers = {
            self._holder[block.path] for block in blocks if block.path.tag == "h1"
        }
        prose_containers = dict.fromkeys(
            self._holder[block.path]
            for block in blocks
            if block.path.tag not in HEADING_TAGS
        )
        candidates = [
            node
            for node in prose_containers
            if node in h1_containers or node.tag in ("article", "main")
        ]
        largest = max(candidates, key=total_chars.get, default=None)
        if template_chars == total_chars:
            return set(blocks)
        slot_tags = {
            block.path.tag for block in blocks if block not in self._template.tokens
        }
        if 2 * template_chars[largest] > total_chars[largest] and "h1" not in slot_tags:
            cells = {
                node
                for node in total_chars
                if node.tag == "td" and largest in node.lineage()
            }
            return {
                block
                for block in blocks
                if self._holder[block.path] is largest
                or self._holder[block.path] in cells
            }
        if not slot_tags.isdisjoint(HEADING_TAGS):
            return set()

        # The pages share a single headline, but its body text may be in nested containers.
        heading_containers = {
            self._holder[block.path]
            for block in blocks
            if block.path.tag in HEADING_TAGS
        }
        shared_containers = set()
        for region in heading_containers.difference(prose_containers):
            if region.tag == "article" or (
                region in h1_containers and region.tag not in ("body", "html")
            ):
                descendants = [
                    node for node in prose_containers if region in node.lineage()
                ]
                if 2 * sum(map(template_chars.get, descendants)) > sum(
                    map(total_chars.get, descendants)
                ):
                    shared_containers.update([region, *descendants])
        return {
            block for block in blocks if self._holder[block.path] in shared_containers
        }


def _is_link_list(block: TextBlock) -> bool:
    """Return whether a block has a high link density, as menus do. Paragraphs and headings are exempt."""
    return (
        block.path.tag != "p"
        and block.path.tag not in HEADING_TAGS
        and 3 * block.n_plain < len(block.words)
    )

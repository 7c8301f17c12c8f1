"""Extract the main text of web pages by comparing pages from the same host.

Each host's distinct pages are hash-partitioned into cohorts of a few dozen, and one wrapper is
induced from all pages in each cohort. The articles are then joined back to the input rows. This
way duplicate pages are extracted only once, and large hosts are distributed across the cluster.

Each page has three digests: ``page`` hashes its host and HTML, ``form`` hashes its host and DOM
tree after boilerplate removal, and ``wording`` hashes only that tree's text. Pages with the same
``form`` share an article. Pages with the same ``wording`` are duplicates: they are assigned to the
same cohort and counted once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    lower,
    pmod,
    regexp_extract,
    sha2,
    substring,
    unhex,
)

from postlake.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    arrow_schema,
    iter_slices,
    make_iterator_udf,
    to_arrow_table,
)
from postlake.llm.columns import with_lookup_columns, quoted_column, unique_column_name
from postlake.llm.furniture import is_article, is_furniture, remove_boilerplate
from postlake.llm.markup import HEADING_TAGS, Element, Page, Text
from postlake.llm.packing import pack_text, tree_to_json, unpack_text, unpack_tree
from postlake.llm.wrappers import Alignment, Slot, Wrapper, hash_page_text
from postlake.sources.scratch import materialize

# Tags that can be part of an article but never the whole article.
_ARTICLE_PART_TAGS = frozenset(
    "blockquote dd details dl figure li ol section table tbody thead tr ul".split()
)
# Weight of template text when scoring article candidates: enough to break ties if no text varies.
_TEMPLATE_WEIGHT = 0.01
_DIGEST_BYTES = 16
# Digests cached per task to skip duplicates early. The rest are deduplicated after the shuffle.
_DEDUP_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class InductionConfig:
    """Configuration for wrapper induction.

    A cohort has about ``cohort_pages`` distinct pages. If their serialized size exceeds
    ``cohort_characters`` bytes, they spill to a temporary file, which does not affect results. Text
    is classified as template if it appears in its slot on at least ``template_share`` of the
    distinct pages. Inside the article it must also appear on at least ``min_pages`` of them, or
    twice as many if the slot also contains other text.
    """

    cohort_pages: int = 64
    cohort_characters: int = 16 << 20
    template_share: float = 0.8
    min_pages: int = 3


def extract_main_text(
    pages: DataFrame,
    config: InductionConfig = InductionConfig(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line in document order.

    The article is the slot with the most text that varies across pages, plus its headline and
    sections, excluding template text and boilerplate. HTML that is null or has no text yields an
    empty string. Pages without a host are compared with each other; no template is detected for a
    page with nothing to compare against. Duplicates are counted once. All rows and columns are
    preserved, except that an existing ``text`` column is replaced.
    """
    url = quoted_column(url_column)
    html = coalesce(quoted_column(html_column), lit(""))
    host = lower(coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit("")))
    page_digest = substring(
        unhex(sha2(concat_ws("/", host, html), 256)), 1, _DIGEST_BYTES
    )
    source_df = pages.select(page_digest, host.cast("binary"), html.cast("binary"))
    source_df = source_df.toDF("page", "host", "html")

    # Parse pages twice, once for counting and once for cohort assignment, to avoid storing trees.
    digests_df = materialize(
        _map_rows(
            source_df,
            _compute_page_digests,
            "page binary, host binary, wording long, form binary",
        )
    )
    large_hosts_df = materialize(
        digests_df.groupBy("host")
        .agg(ceil(count_distinct("wording") / config.cohort_pages).alias("cohorts"))
        .filter(col("cohorts") > 1)
    )
    cohort_trees_df = with_lookup_columns(
        _map_rows(
            source_df,
            _pack_trees,
            "host binary, wording long, form binary, tree binary",
        ),
        col("host"),
        large_hosts_df,
        lambda num_cohorts: {"cohort": pmod("wording", coalesce(num_cohorts, lit(1)))},
    )
    articles_df = _map_rows(
        cohort_trees_df.select("host", "cohort", "form", "tree")
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "form"),
        lambda rows: _extract_packed_articles(rows, config),
        "form binary, article binary",
    )

    key_column = unique_column_name(pages, "form")
    unpack_udf = make_iterator_udf(_unpacked, "string")
    keyed_df = with_lookup_columns(
        pages,
        page_digest,
        digests_df.select("page", "form").distinct(),
        lambda digest: {key_column: digest},
    )
    return with_lookup_columns(
        keyed_df,
        col(key_column),
        articles_df,
        lambda article: {"text": unpack_udf(article)},
    ).drop(key_column)


def extract_host_articles(
    pages: Sequence[str], config: InductionConfig = InductionConfig()
) -> list[str]:
    """Return the article text of each page, given pages from a single host."""
    roots = {html: _parse_tree(html) for html in dict.fromkeys(pages)}
    articles = dict(zip(roots, _extract_articles(roots.values, config)))
    return [articles[html] for html in pages]


def _parse_tree(html: str) -> Element:
    root = Page(html, skip=is_furniture).root
    remove_boilerplate(root)
    return root


def _extract_articles(
    iter_roots: Callable[[], Iterable[Element]], config: InductionConfig
) -> Iterator[str]:
    """Yield each tree's article text, making three passes over the trees: align, score, extract."""
    alignments = Wrapper(iter_roots()).alignments
    extractor = _ArticleExtractor(zip(iter_roots(), alignments), config)
    for root, alignment in zip(iter_roots(), alignments):
        yield "\n".join(extractor.article(root, alignment))


def _parse_pages(sources: Iterable[tuple]) -> Iterator[tuple]:
    for page_digest, host, html in _skip_recent_duplicates(sources):
        root = _parse_tree(html.decode(errors="replace"))
        tree_json = tree_to_json(root)
        tree_digest = sha256(host + b"/" + tree_json.encode()).digest()[:_DIGEST_BYTES]
        yield tree_digest, page_digest, host, hash_page_text(root), tree_json


def _compute_page_digests(sources: Iterable[tuple]) -> Iterator[tuple]:
    for tree_digest, page_digest, host, text_digest, _ in _parse_pages(sources):
        yield page_digest, host, text_digest, tree_digest


def _pack_trees(sources: Iterable[tuple]) -> Iterator[tuple]:
    for tree_digest, _, host, text_digest, tree_json in _skip_recent_duplicates(
        _parse_pages(sources)
    ):
        yield host, text_digest, tree_digest, pack_text(tree_json)


def _skip_recent_duplicates(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Deduplicate rows by their first field on a best-effort basis, using a bounded cache."""
    seen = set()
    for row in rows:
        if row[0] not in seen:
            if len(seen) >= _DEDUP_CACHE_SIZE:
                seen.clear()
            seen.add(row[0])
            yield row


def _extract_packed_articles(
    rows: Iterable[tuple], config: InductionConfig
) -> Iterator[tuple]:
    """Yield each distinct ``form`` with its article, from sorted (host, cohort, form, tree) rows."""
    for _, cohort_rows in groupby(rows, key=itemgetter(0, 1)):
        yield from _extract_cohort_articles(map(itemgetter(2, 3), cohort_rows), config)


def _extract_cohort_articles(
    trees: Iterable[tuple[bytes, bytes]], config: InductionConfig
) -> Iterator[tuple]:
    with SpooledTemporaryFile(config.cohort_characters) as spool:
        sizes = {}
        for tree_digest, packed_tree in trees:
            if tree_digest not in sizes:
                sizes[tree_digest] = spool.write(packed_tree)

        def iter_roots() -> Iterator[Element]:
            spool.seek(0)
            for size in sizes.values():
                yield unpack_tree(spool.read(size))

        yield from zip(sizes, map(pack_text, _extract_articles(iter_roots, config)))


def _unpacked(inputs: Iterator[list[pa.Array]]) -> Iterator[pa.Array]:
    for (packed,) in inputs:
        for rows in _batch_rows((unpack_text(value),) for value in packed.to_pylist()):
            yield pa.array([text for (text,) in rows], pa.string())


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Transform each partition's rows. The largest column must be last in both input and output."""
    output_schema = arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch.columns[-1])
        )
        input_rows = (
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        )
        for output_rows in _batch_rows(transform(input_rows)):
            yield from to_arrow_table(output_rows, output_schema).to_batches()

    return df.mapInArrow(transform_batches, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows, flushing at ``SLICE_ROWS`` rows or when their last fields total ``SLICE_BYTES``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1])
        if len(batch) >= SLICE_ROWS or size >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class _ArticleExtractor:
    """Extracts article text from pages aligned to the same wrapper."""

    def __init__(
        self, pages: Iterable[tuple[Element, Alignment]], config: InductionConfig
    ):
        self._induction = config
        # Element-to-slot mapping for the current page.
        self._slots: dict[Element, Slot] = {}
        # Non-link characters directly inside each slot or its leaf blocks, summed over all pages.
        self._varying: Counter[Slot] = Counter()
        self._constant: Counter[Slot] = Counter()
        for root, alignment in pages:
            if not alignment.is_copy:
                self._slots = alignment.slots_of(root)
                self._weigh(root, root)

    def article(self, root: Element, alignment: Alignment) -> Iterator[str]:
        self._slots = alignment.slots_of(root)
        path = max(
            _container_paths([root]), key=lambda candidate: self._promise(candidate[-1])
        )
        best_slot = self._slots[path[-1]]
        while len(path) > 1 and _is_article_part(path):
            path.pop()
        # If the article is mostly constant, the pages are versions of the same article, so skip
        # template removal.
        compared_pages = (
            best_slot.pages
            if self._varying[best_slot] > self._constant[best_slot]
            else 0
        )
        return self._content(
            path[-1], compared_pages, keeps_links=path[-1].tag == "article"
        )

    def _weigh(self, element: Element, parent: Element) -> None:
        slot = self._slots[element]
        container = slot if element.elements() else self._slots[parent]
        for child in element.children:
            if isinstance(child, Element):
                self._weigh(child, element)
            elif self._is_constant(slot, child):
                self._constant[container] += len(child.value) - child.linked
            else:
                self._varying[container] += len(child.value) - child.linked

    def _is_constant(self, slot: Slot, text: Text) -> bool:
        return slot.pages_with(text.value) >= max(
            2, self._induction.template_share * slot.pages
        )

    def _promise(self, element: Element) -> tuple[float, int]:
        """Score an element as a candidate article container.

        Ranks by its slot's weighted non-link text length per page, smoothed to penalise slots seen
        on few pages. Ties are broken by the length of the element's own varying text.
        """
        slot = self._slots[element]
        element_chars = sum(
            len(text.value) - text.linked
            for block in (element, *element.elements())
            for text in block.children
            if isinstance(text, Text)
            and not self._is_constant(self._slots[block], text)
        )
        slot_chars = self._varying[slot] + _TEMPLATE_WEIGHT * self._constant[slot]
        return slot_chars / (slot.pages + 2), element_chars

    def _content(
        self, element: Element, compared_pages: int, keeps_links: bool
    ) -> Iterator[str]:
        for child in element.children:
            if isinstance(child, Text):
                if not self._is_template(
                    self._slots[element], child.value, compared_pages
                ):
                    yield child.value
            elif child.tag == "h1":
                yield from (text.value for text in child.texts())
            elif keeps_links or not _is_link_list(child):
                yield from self._content(child, compared_pages, keeps_links)

    def _is_template(self, slot: Slot, text: str, compared_pages: int) -> bool:
        min_pages = self._induction.min_pages * (1 if len(slot.texts) == 1 else 2)
        share_threshold = self._induction.template_share * compared_pages
        return compared_pages > 0 and slot.pages_with(text) >= max(
            min_pages, share_threshold
        )


def _container_paths(path: list[Element]) -> Iterator[list[Element]]:
    """Yield the given path, then the path to each descendant that has child elements."""
    yield path
    for child in path[-1].elements():
        if child.elements():
            yield from _container_paths([*path, child])


def _is_article_part(path: list[Element]) -> bool:
    """Return whether the last element in the path is only part of the article."""
    *_, parent, element = path
    if element.tag == "article":
        return False
    if any(ancestor.tag == "article" for ancestor in path):
        return True
    if is_article(element):
        return False
    siblings = [child for child in parent.elements() if child is not element]
    # Directly under the body, elements with the same tag and class are likely layout columns or rows.
    if len(path) > 2 and any(
        sibling.tag == "p" or _are_same_kind(sibling, element) for sibling in siblings
    ):
        return True
    is_part = element.tag in _ARTICLE_PART_TAGS or any(map(_is_headline, siblings))
    return is_part and not element.contains("h1")


def _are_same_kind(left: Element, right: Element) -> bool:
    signatures = {
        (element.tag, element.attributes.get("class")) for element in (left, right)
    }
    return len(signatures) == 1 and signatures.isdisjoint({("div", None), ("td", None)})


def _is_headline(element: Element) -> bool:
    return element.contains("h1") and not any(text.linked for text in element.texts())


def _is_link_list(element: Element) -> bool:
    if element.tag == "p" or element.tag in HEADING_TAGS:
        return False
    texts = list(element.texts())
    return sum(text.linked for text in texts) >= 0.7 * sum(
        len(text.value) for text in texts
    )

"""Main text extraction from web pages using wrapper induction.

Pages from one host are aligned into a common tree, the *wrapper*, by simple tree matching (Yang,
"Identifying Syntactic Differences Between Two Programs", 1991). Text that is constant across pages
is template; slots whose text varies are content. Ads and comments vary too, so the article is the
region with most of the varying text, excluding nodes marked up as boilerplate (``FURNITURE``).

A host's distinct page shapes (tree structures without text) are aligned in bounded-size cohorts,
and the resulting wrappers are merged recursively until one remains. Texts are then counted per slot
across the host, so every page uses host-wide statistics, while a skewed host with a third of all
pages is still distributed across the cluster. Pages are parsed once; alignment shuffles only their
shapes, and counting shuffles only hashes.
"""

import json
import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.documents import sanitize_text
from starloom.llm.page_copies import Originals, find_copies, repeated_texts, spare_words
from starloom.llm.page_trees import ARTICLE, FURNITURE, MAIN, Node, Page, parse_page
from starloom.llm.tree_matching import Matching, match_trees
from starloom.llm.workers import map_rows
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

COHORT_PAGES = 32

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_MENU_LINK_DENSITY = 2 / 3
# A slot holds rotating boilerplate if fewer than this fraction of pages have unique text in it.
_BOILERPLATE_NOVELTY_THRESHOLD = 0.1
# A region is narrowed to a child that has more than this share of its varying text.
_DOMINANT_SHARE = 0.6

# Nodes are identified by preorder index within the page, and texts by a hash seeded with the path.
_PARSED_SCHEMA = (
    "host string, page_id bigint, url string, tree binary, shape string, core_words int, "
    "texts array<struct<node: int, block: int, text: bigint, is_first: boolean, "
    "length: int, characters: int, linked: int, words: int>>"
)
_SLOT_COUNT_FIELDS = (
    "pages",
    "characters",
    "linked",
    "novel_texts",
    "novel_characters",
)


class TemplateThreshold(NamedTuple):
    """The number and fraction of distinct pages a text must appear on to count as template."""

    pages: int
    share: float


# Use a stricter template threshold inside regions marked up as article or main content.
_IN_STORY = TemplateThreshold(pages=5, share=0.9)
_ELSEWHERE = TemplateThreshold(pages=2, share=2 / 3)


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each (page_id, url, html) row.

    The text has one block per line, and is empty for null or empty HTML and template-only pages. A
    page with no host, or whose host has only duplicates of it, is extracted from its markup alone.
    Every row is returned, even if its ID is null or duplicated. Other columns are ignored. Shapes
    are aligned in order of their minimum page ID, so the result does not depend on partitioning.
    ``cohort_pages`` is the approximate number of pages aligned or compared per batch.
    """
    cohort_pages = max(cohort_pages, 2)
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host")
    input_df = pages.select(
        host, col("page_id").cast("bigint"), "url", sanitize_text("html")
    )
    key_columns = {
        "page": monotonically_increasing_id(),
        "layout": md5("shape"),
        "draw": xxhash64("page_id", "url", "tree"),
    }
    parsed_df = materialize(
        map_rows(input_df, _parse_pages, _PARSED_SCHEMA).withColumns(key_columns)
    )
    layout_counts_df, page_counts_df = _compute_host_counts(
        parsed_df.filter(isnotnull("host")), cohort_pages
    )
    enriched_df = lookup(
        lookup(parsed_df, layout_counts_df, ["host", "layout"]),
        page_counts_df,
        ["page"],
    )
    enriched_df = enriched_df.select(
        "page_id", "url", "tree", "slot_counts", "text_counts"
    )
    return map_rows(
        enriched_df, _extract_pages, "page_id bigint, url string, text string"
    )


@dataclass(eq=False)
class Slot:
    """A wrapper node that tracks the number of distinct pages containing each of its texts.

    ``path`` is a hash of the labels from the root to this node. Alignment preserves order, so pages
    of different lengths can map the same text to several slots with the same path. ``pooled`` maps
    each text to the number of pages containing it in any of those slots, and the sum of those
    slots' page counts. A novel text appears on only one page.
    """

    label: tuple[str, str, str]
    path: int = 0
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    pooled: dict[str, tuple[int, int]] = field(default_factory=dict)
    characters: int = 0
    linked: int = 0
    novel_texts: int = 0
    novel_characters: int = 0

    def is_constant(self, text: str, threshold: TemplateThreshold) -> bool:
        """Return whether a text meets the template threshold or is rotating boilerplate."""
        frequency, total_pages = self.pooled.get(text, (0, 0))
        if frequency >= threshold.pages and frequency > threshold.share * total_pages:
            return True
        frequency = self.texts.get(text, 0)
        return frequency >= threshold.pages and (
            frequency > threshold.share * self.pages or self._rotates
        )

    @property
    def is_menu(self) -> bool:
        """Whether the slot's text is mostly links."""
        return self.linked > _MENU_LINK_DENSITY * self.characters

    @property
    def varying_text(self) -> float:
        """The average number of novel characters per page in this slot; 0 for menus."""
        return 0.0 if self.is_menu else self.novel_characters / max(self.pages, 1)

    @property
    def _rotates(self) -> bool:
        return self.novel_texts < _BOILERPLATE_NOVELTY_THRESHOLD * self.pages


@dataclass
class Placed:
    """A page node and the wrapper slot it is aligned to."""

    slot: Slot
    blocks: list[int]
    children: list["Placed"]

    def walk(self) -> Iterator["Placed"]:
        """Yield this node and its descendants in preorder, skipping ``FURNITURE`` subtrees."""
        if self.slot.label[2] != FURNITURE:
            yield self
            for child in self.children:
                yield from child.walk()


def extract_host_texts(pages: list[Page]) -> list[str]:
    """Induce a wrapper from pages of a single host and return the main text of each."""
    wrapper = Slot(pages[0].root.label)
    deduplicator = Originals()
    aligned_roots = [
        _merge_into_wrapper(wrapper, page.root, match_trees(wrapper, page.root)[1])
        for page in pages
    ]
    # Exclude exact and near duplicates so that a repeated article is not classified as template.
    _update_slot_counts(
        [
            pair
            for pair in zip(aligned_roots, pages)
            if deduplicator.admit(_words(*pair))
        ]
    )
    return list(map(_extract_content, aligned_roots, pages))


def _merge_into_wrapper(slot: Slot, node: Node, matching: Matching) -> Placed:
    """Align a page node to its slot, inserting a new slot for each unmatched child."""
    matches = {
        child_index: (slot_index, child_matching)
        for child_index, slot_index, child_matching in matching
    }
    merged_slots = []
    aligned_children = []
    next_slot_index = 0
    for child_index, child in enumerate(node.children):
        slot_index, child_matching = matches.get(child_index, (None, []))
        if slot_index is None:
            merged_slots.append(
                Slot(child.label, _hash_text(" ".join(child.label), slot.path))
            )
        else:
            merged_slots += slot.children[next_slot_index : slot_index + 1]
            next_slot_index = slot_index + 1
        aligned_children.append(
            _merge_into_wrapper(merged_slots[-1], child, child_matching)
        )
    slot.children = merged_slots + slot.children[next_slot_index:]
    return Placed(slot, node.blocks, aligned_children)


def _wrap_single_tree(root: Node) -> Placed:
    """Align a single tree to a new, empty wrapper."""
    return _merge_into_wrapper(Slot(root.label), root, [])


def _hash_text(text: str, path_hash: int) -> int:
    return xxh64_intdigest(text.encode(), path_hash) >> 1


def _words(root: Placed, page: Page) -> set[str]:
    texts = (
        page.blocks[block_index][0]
        for node in root.walk()
        for block_index in node.blocks
    )
    return set(" ".join(texts).split())


def _update_slot_counts(unique_pages: list[tuple[Placed, Page]]) -> None:
    """Update slot counts in place; the in-memory equivalent of ``_compute_host_counts``."""
    slots_by_text = defaultdict(set)
    pages_by_text = defaultdict(set)
    for page_index, (root, page) in enumerate(unique_pages):
        for node in root.walk():
            slot, blocks = node.slot, [
                page.blocks[block_index] for block_index in node.blocks
            ]
            slot.pages += 1
            slot.characters += sum(len(text) for text, _ in blocks)
            slot.linked += sum(link_chars for _, link_chars in blocks)
            for text in {text for text, _ in blocks}:
                slot.texts[text] += 1
                slots_by_text[slot.path, text].add(slot)
                pages_by_text[slot.path, text].add(page_index)
    for (path_hash, text), slots in slots_by_text.items():
        pooled_counts = len(pages_by_text[path_hash, text]), sum(
            slot.pages for slot in slots
        )
        for slot in slots:
            slot.pooled[text] = pooled_counts
            if slot.texts[text] == 1:
                slot.novel_texts += 1
                slot.novel_characters += len(text)


def _extract_content(root: Placed, page: Page) -> str:
    articles = _find_nodes_by_purpose(root, ARTICLE) or _find_nodes_by_purpose(
        root, MAIN
    )
    # Filter by weight, since short teasers for other pages may also be marked up as articles.
    max_weight = max(map(_varying_text_weight, articles), default=0)
    regions = [
        article
        for article in articles
        if 2 * _varying_text_weight(article) >= max_weight
    ] or [_find_densest_region(root)]
    content_indices = [
        block_index
        for region in regions
        for node in region.walk()
        if articles or not node.slot.is_menu
        for block_index in node.blocks
        if not node.slot.is_constant(
            page.blocks[block_index][0], _IN_STORY if articles else _ELSEWHERE
        )
    ]
    return "\n".join(
        page.blocks[block_index][0] for block_index in sorted(content_indices)
    )


def _find_nodes_by_purpose(node: Placed, purpose: str) -> list[Placed]:
    """Return the outermost nodes with the given purpose, skipping ``FURNITURE`` subtrees."""
    if node.slot.label[2] in (purpose, FURNITURE):
        return [node] if node.slot.label[2] == purpose else []
    return [
        found
        for child in node.children
        for found in _find_nodes_by_purpose(child, purpose)
    ]


def _varying_text_weight(region: Placed) -> float:
    return sum(node.slot.varying_text for node in region.walk())


def _find_densest_region(region: Placed) -> Placed:
    """Descend into the child with most of the varying text, stopping before prose is dropped."""
    while region.children:
        densest_child = max(region.children, key=_varying_text_weight)
        has_prose = any(
            child.slot.label[0] in ("h1", "p") and child.slot.varying_text
            for child in region.children
        )
        if has_prose or _varying_text_weight(
            densest_child
        ) <= _DOMINANT_SHARE * _varying_text_weight(region):
            break
        region = densest_child
    return region


def _compute_host_counts(
    parsed_df: DataFrame, cohort_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Compute host-wide ``slot_counts`` per (host, layout) and shared ``text_counts`` per page."""
    page_texts_df = parsed_df.select(
        "host", "page", "core_words", inline("texts")
    ).filter("is_first")
    page_texts_df = page_texts_df.select("host", "page", "text", "words", "core_words")
    repeated_df = repeated_texts(page_texts_df)
    trees_df = parsed_df.select("page", "page_id", "draw", "tree")
    duplicates_df = find_copies(
        trees_df, page_texts_df, repeated_df, _extract_serialized_words, cohort_pages
    )

    shapes_df = parsed_df.groupBy("host", "layout", "shape").agg(
        F.min("page_id").alias("first")
    )
    layouts_df = _assign_host_slots(materialize(shapes_df), cohort_pages)
    aligned_df = lookup(
        parsed_df.select("host", "layout", "page", "texts"),
        layouts_df,
        ["host", "layout"],
    )
    unique_pages_df = lookup(aligned_df, duplicates_df, ["page"], "anti")

    def explode_texts(pages: DataFrame) -> DataFrame:
        texts = transform(
            "texts", lambda t: t.withField("slot", col("slots")[t["node"]])
        )
        return pages.select("host", "page", inline(texts))

    # Texts unique to one page are aggregated into a single row per slot before the shuffle.
    shared_text = when(isnotnull("seen"), col("text")).alias("text")
    counts_df = materialize(
        lookup(explode_texts(unique_pages_df), repeated_df, ["host", "text"])
        .groupBy("host", "slot", shared_text)
        .agg(
            count("*").alias("seen"),
            count_if("is_first").alias("firsts"),
            *(F.sum(name).alias(name) for name in ("length", "characters", "linked")),
        )
    )
    is_novel = isnull("text") | (col("seen") == 1)
    novelty_columns = {"novel_texts": col("seen"), "novel_characters": col("length")}
    slot_occurrences_df = unique_pages_df.select(
        "host", explode("slots").alias("slot"), lit(1).alias("pages")
    )
    slot_counts_df = materialize(
        counts_df.withColumns(
            {name: when(is_novel, value) for name, value in novelty_columns.items()}
        )
        .unionByName(slot_occurrences_df, allowMissingColumns=True)
        .groupBy("host", "slot")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in _SLOT_COUNT_FIELDS)
        )
    )
    nodes_df = layouts_df.select(
        "host", "layout", posexplode("slots").alias("node", "slot")
    )
    layout_counts_df = (
        lookup(nodes_df, slot_counts_df, ["host", "slot"])
        .fillna(0, _SLOT_COUNT_FIELDS)
        .groupBy("host", "layout")
        .agg(collect_list(array("node", *_SLOT_COUNT_FIELDS)).alias("slot_counts"))
    )

    shared_df = counts_df.filter(isnotnull("text")).select(
        "host", "slot", "text", "seen", "firsts"
    )
    pooled_df = (
        lookup(
            shared_df, slot_counts_df.select("host", "slot", "pages"), ["host", "slot"]
        )
        .groupBy("host", "text")
        .agg(F.sum("firsts").alias("pooled_seen"), F.sum("pages").alias("pooled_pages"))
        .filter(col("pooled_seen") > 1)
    )
    shared_df = materialize(lookup(shared_df, pooled_df, ["host", "text"], "inner"))
    text_counts = array("node", "block", "seen", "pooled_seen", "pooled_pages")
    page_counts_df = (
        lookup(explode_texts(aligned_df), shared_df, ["host", "slot", "text"], "inner")
        .groupBy("page")
        .agg(collect_list(text_counts).alias("text_counts"))
    )
    return materialize(layout_counts_df), materialize(page_counts_df)


def _assign_host_slots(shapes_df: DataFrame, cohort_pages: int) -> DataFrame:
    """Map the nodes of each (host, layout) to their ``slots`` in the host's merged wrapper."""
    cohort_counts_df = shapes_df.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    shapes_with_counts_df = lookup(
        shapes_df, cohort_counts_df.filter(col("cohorts") > 1), ["host"]
    )
    # The cohort is null when all of a host's shapes fit in a single cohort.
    cohort = pmod(xxhash64("layout"), col("cohorts")).alias("cohort")
    cohorts_df = shapes_with_counts_df.select(
        "host", cohort, "first", "layout", "shape"
    )
    sorted_df = cohorts_df.repartition("host", "cohort").sortWithinPartitions(
        *cohorts_df.columns
    )
    schema = "host string, cohort bigint, layout string, slots array<int>, shape string"
    aligned_df = materialize(map_rows(sorted_df, _align_cohorts, schema))
    layouts_df = aligned_df.filter(isnull("shape"))
    cohort_key = col("cohort").cast("string")
    sort_key = col("cohort").alias("first")
    wrappers_df = aligned_df.filter(isnotnull("shape"))
    if wrappers_df.isEmpty():
        return layouts_df.select("host", "layout", "slots")
    slot_mapping_df = _assign_host_slots(
        wrappers_df.select("host", cohort_key.alias("layout"), "shape", sort_key),
        cohort_pages,
    )
    slot_mapping_df = slot_mapping_df.toDF("host", "cohort", "onward")
    joined_df = lookup(
        layouts_df.withColumn("cohort", cohort_key), slot_mapping_df, ["host", "cohort"]
    )
    slots = transform("slots", lambda slot: coalesce(col("onward")[slot], slot))
    return materialize(joined_df.select("host", "layout", slots.alias("slots")))


def _align_cohorts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each layout's slots, then the cohort's wrapper shape if the host has other cohorts."""
    for (host, cohort), cohort_rows in groupby(rows, itemgetter(0, 1)):
        wrapper, aligned_roots = None, {}
        for *_, layout, shape in cohort_rows:
            root = _shape_to_tree(json.loads(shape))
            wrapper = wrapper or Slot(root.label)
            aligned_roots[layout] = _merge_into_wrapper(
                wrapper, root, match_trees(wrapper, root)[1]
            )
        slot_indices = {slot: index for index, slot in enumerate(_walk_slots(wrapper))}
        for layout, aligned_root in aligned_roots.items():
            yield host, cohort, layout, [
                slot_indices[node.slot] for node in aligned_root.walk()
            ], None
        if cohort is not None:
            yield host, cohort, None, [], json.dumps(_tree_to_shape(wrapper))


def _walk_slots(slot: Slot) -> Iterator[Slot]:
    """Yield a wrapper's slots in the same order as ``Placed.walk``."""
    if slot.label[2] != FURNITURE:
        yield slot
        for child in slot.children:
            yield from _walk_slots(child)


def _tree_to_shape(tree: Slot | Node) -> list:
    return [tree.label, *map(_tree_to_shape, tree.children)]


def _shape_to_tree(shape: list) -> Node:
    return Node(tuple(shape[0]), list(map(_shape_to_tree, shape[1:])), [])


def _deserialize_page(tree: bytes) -> Page:
    return pickle.loads(zlib.decompress(tree))


def _extract_serialized_words(tree: bytes) -> set[str]:
    page = _deserialize_page(tree)
    return _words(_wrap_single_tree(page.root), page)


def _parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for host, page_id, url, html in rows:
        page = parse_page(html)
        tree = zlib.compress(pickle.dumps(page), 1)
        shape = json.dumps(_tree_to_shape(page.root))
        root = _wrap_single_tree(page.root)
        texts = list(_hash_node_texts(root, page))
        core_words = sum(map(itemgetter(-1), texts)) - spare_words(_words(root, page))
        yield host, page_id, url, tree, shape, core_words, texts


def _hash_node_texts(root: Placed, page: Page) -> Iterator[tuple]:
    """Yield a ``texts`` entry of ``_PARSED_SCHEMA`` for each distinct text in each node."""
    seen_hashes = set()
    for node_index, node in enumerate(root.walk()):
        totals = {}
        for block_index in node.blocks:
            text, link_chars = page.blocks[block_index]
            _, total_chars, total_link_chars = totals.get(text, (0, 0, 0))
            totals[text] = (
                block_index,
                total_chars + len(text),
                total_link_chars + link_chars,
            )
        for text, (block_index, total_chars, link_chars) in totals.items():
            text_hash = _hash_text(text, node.slot.path)
            word_count = len(set(text.split()))
            yield node_index, block_index, text_hash, text_hash not in seen_hashes, len(
                text
            ), total_chars, link_chars, word_count
            seen_hashes.add(text_hash)


def _extract_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, tree, slot_counts, text_counts in rows:
        page = _deserialize_page(tree)
        if slot_counts is None:
            yield page_id, url, extract_host_texts([page])[0]
            continue
        root = _wrap_single_tree(page.root)
        slots = list(_walk_slots(root.slot))
        for node_index, *counts in slot_counts:
            vars(slots[node_index]).update(zip(_SLOT_COUNT_FIELDS, counts))
        for node_index, block_index, frequency, *pooled_counts in text_counts or ():
            text = page.blocks[block_index][0]
            slots[node_index].texts[text], slots[node_index].pooled[text] = (
                frequency,
                tuple(pooled_counts),
            )
        yield page_id, url, _extract_content(root, page)

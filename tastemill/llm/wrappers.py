"""Main text extraction for web pages, using wrappers induced from all pages of each host.

1. Each page is reduced to its tree shape and a digest of each leaf's text.
2. Each layout (a distinct shape within a host) is aligned with the host's most common similar
   layout by simple tree matching. Layouts that match none of the common ones are aligned with each
   other in further passes until none remain. Leaves aligned with the same leaf form one slot.
3. Slot statistics are computed over distinct articles, however often each was fetched. Constant
   slots are boilerplate, and varying slots locate the article; see ``regions``.
4. The per-layout wrappers are joined back to the pages.

Only aggregates are grouped by host, never the pages themselves, so a host may be of any size.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemill.llm.batches import annotate_texts
from tastemill.llm.html_trees import PageOutline, outline
from tastemill.llm.joins import join_lookup
from tastemill.llm.regions import SlotStats, main_text_mask
from tastemill.llm.tree_matching import Node, match_trees
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import top_k
from tastemill.sources.storage import stage

# Initial and maximum exemplars per host. Doubling each pass keeps diverse hosts to a few passes.
_FIRST_EXEMPLARS, _EXEMPLARS_PER_PASS = 8, 128
_MIN_SIMILARITY = 0.5
# Pages are the same article if they share their longest block and all blocks at least this long.
_MIN_ARTICLE_BLOCK_CHARS = 80

_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/:?#]+)"
_DIGESTS_SCHEMA = "shape string, story bigint, leaves array<struct<digest: bigint, chars: bigint, links: bigint>>"
_BLOCKS_SCHEMA = "shape string, blocks array<struct<leaf: int, text: string>>"
_ALIGNED_SCHEMA = (
    "site bigint, layout bigint, shape string, n bigint, "
    "slots array<struct<layout: bigint, leaf: bigint>>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row, with one block per line.

    Null and empty pages give an empty text, and long or malformed pages are parsed in full. A page
    without a host is classified on its own, by its markup and text weight. Pages with the same
    article each get an output row but count once in the statistics. If regions tie on weight, the
    first is chosen. Other columns are ignored, whatever their names, and empty input gives empty
    output.
    """
    host = lower(regexp_extract("url", _HOST_PATTERN, 1))
    site = when(host != "", xxhash64(host)).otherwise(xxhash64("html"))
    pages = pages.select(
        "page_id", "url", site.alias("site"), col("html").alias("text")
    )
    wrappers = _induce_wrappers(pages.select("site", "text"))
    parsed = annotate_texts(pages, _BLOCKS_SCHEMA, lambda: _blocks).withColumn(
        "layout", _layout()
    )
    joined = join_lookup(parsed, wrappers, "layout", "left", width=size("content") + 1)
    content_blocks = F.filter("blocks", lambda block: get("content", block["leaf"]))
    return joined.select(
        "page_id", "url", array_join(content_blocks["text"], "\n").alias("text")
    )


def _induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``layout, content``, where ``content`` flags the layout's main text leaves."""
    digests = annotate_texts(pages, _DIGESTS_SCHEMA, lambda: _digests).withColumn(
        "layout", _layout()
    )
    digests = stage(digests.distinct())
    layouts = stage(
        digests.groupBy("site", "layout", "shape").agg(count("*").alias("n"))
    )
    slots = _assign_slots(layouts)
    leaves = slots.select("layout", posexplode("slots").alias("leaf", "slot"))
    leaves = lookup_join(leaves, stage(_compute_slot_stats(digests, slots)), "slot")
    leaf_stats = sort_array(collect_list(struct("leaf", *SlotStats._fields)))
    layout_stats = (
        leaves.groupBy("layout").agg(leaf_stats.alias("facts")).join(layouts, "layout")
    )
    return layout_stats.mapInArrow(
        _classify_layout_leaves, "layout bigint, content array<boolean>"
    )


def _assign_slots(layouts: DataFrame) -> DataFrame:
    """Return ``layout, n, slots``, where ``slots`` holds the slot ID of each leaf."""
    pending = layouts
    n_exemplars = _FIRST_EXEMPLARS
    assigned = []
    while not assigned or not pending.isEmpty():
        aligned = stage(_align_with_exemplars(pending, n_exemplars))
        assigned.append(
            aligned.filter(isnotnull("slots")).select("layout", "n", "slots")
        )
        pending = aligned.filter(isnull("slots")).drop("slots")
        n_exemplars = min(2 * n_exemplars, _EXEMPLARS_PER_PASS)
    return reduce(DataFrame.union, assigned)


def _align_with_exemplars(layouts: DataFrame, n_exemplars: int) -> DataFrame:
    """Add ``slots``, which is null unless the layout is an exemplar of its host or matches one."""
    top_layouts = top_k(layouts, ["site"], [desc("n"), "layout"], n_exemplars)
    sorted_by_rank = sort_array(collect_list(struct("rank", "layout", "shape")))
    exemplars = stage(
        top_layouts.groupBy("site").agg(sorted_by_rank.alias("exemplars"))
    )
    aligned = lookup_join(layouts, exemplars, "site").mapInArrow(
        _align_layout_batches, _ALIGNED_SCHEMA
    )
    return aligned.withColumn("slots", transform("slots", lambda slot: xxhash64(slot)))


def _compute_slot_stats(digests: DataFrame, slots: DataFrame) -> DataFrame:
    """Compute the ``SlotStats`` fields per ``slot``, counting one text per article and slot."""
    slot_values = lookup_join(
        digests.select("layout", "story", "leaves"), slots, "layout", count="n"
    )
    slot_values = slot_values.select("story", inline(arrays_zip("slots", "leaves")))
    fields = ("digest", "chars", "links")
    aggregates = [
        min_by(f"leaves.{name}", "leaves.digest").alias(name) for name in fields
    ]
    per_article = slot_values.groupBy(col("slots").alias("slot"), "story").agg(
        *aggregates
    )
    text_counts = per_article.groupBy("slot", *fields).count()
    sums = {"n_stories": "count", "n_texts": lit(1), "chars": "chars", "links": "links"}
    return text_counts.groupBy("slot").agg(
        *[F.sum(column).alias(name) for name, column in sums.items()]
    )


def _layout() -> Column:
    return xxhash64("site", "shape")


def _digests(pages: pa.Array) -> list[list]:
    shapes, fingerprints, digests = [], [], []
    for page in map(outline, pages.fill_null("").to_pylist()):
        texts = [
            "\n".join([page.texts[block] for block in leaf]) for leaf in page.leaves
        ]
        link_chars = [
            sum([page.link_chars[block] for block in leaf]) for leaf in page.leaves
        ]
        shapes.append(json.dumps(page.shape))
        fingerprints.append(_fingerprint_article(page))
        digests.append(
            [(zlib.crc32(t.encode()), len(t), n) for t, n in zip(texts, link_chars)]
        )
    return [shapes, fingerprints, digests]


def _fingerprint_article(page: PageOutline) -> int:
    non_link_chars = {
        i: len(page.texts[i]) - page.link_chars[i] for leaf in page.leaves for i in leaf
    }
    min_chars = min(_MIN_ARTICLE_BLOCK_CHARS, max(non_link_chars.values(), default=0))
    article_text = "\n".join(
        sorted(
            {page.texts[i] for i, chars in non_link_chars.items() if chars >= min_chars}
        )
    )
    return len(article_text) << 32 | zlib.crc32(article_text.encode())


def _blocks(pages: pa.Array) -> list[list]:
    shapes, blocks = [], []
    for page in map(outline, pages.fill_null("").to_pylist()):
        block_leaf_pairs = sorted(
            (block, i) for i, leaf in enumerate(page.leaves) for block in leaf
        )
        shapes.append(json.dumps(page.shape))
        blocks.append([(leaf, page.texts[block]) for block, leaf in block_leaf_pairs])
    return [shapes, blocks]


def _align_layout_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slots_type = pa.list_(pa.struct({"layout": pa.int64(), "leaf": pa.int64()}))
    for batch in batches:
        cache = {}
        slots = pa.array(
            [_slots(row, row["exemplars"], cache) for row in batch.to_pylist()],
            slots_type,
        )
        yield batch.select(["site", "layout", "shape", "n"]).append_column(
            "slots", slots
        )


def _slots(
    layout: dict, exemplars: list[dict], cache: dict
) -> list[tuple[int, int]] | None:
    """Map each leaf to the slot of its match in the first similar exemplar, or to its own slot.

    Returns None if no exemplar is similar, which defers the layout to a later pass. ``cache``
    memoizes the exemplars' own slots.
    """
    tree = Node.of(json.loads(layout["shape"]))
    slots = [(layout["layout"], leaf) for leaf in tree.leaves]
    for exemplar in exemplars:
        if exemplar["layout"] == layout["layout"]:
            return slots
        exemplar_tree = Node.of(json.loads(exemplar["shape"]))
        n_matched, pairs = match_trees(tree, exemplar_tree)
        if pairs and n_matched >= _MIN_SIMILARITY * min(tree.size, exemplar_tree.size):
            if exemplar["layout"] not in cache:
                cache[exemplar["layout"]] = _slots(exemplar, exemplars, cache)
            for leaf, exemplar_leaf in pairs:
                slots[leaf] = cache[exemplar["layout"]][exemplar_leaf]
            return slots
    return None


def _classify_layout_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_content_mask(layout: dict) -> list[bool]:
        slots = [
            SlotStats(*map(stats.get, SlotStats._fields)) for stats in layout["facts"]
        ]
        return main_text_mask(Node.of(json.loads(layout["shape"])), slots)

    for batch in filter(len, batches):
        masks = list(map(compute_content_mask, batch.to_pylist()))
        yield pa.record_batch({"layout": batch["layout"], "content": masks})

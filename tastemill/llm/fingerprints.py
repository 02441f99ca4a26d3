"""Merkle tree fingerprints of texts, computed with built-in column functions only.

The root hashes its sections, a section hashes its paragraphs, and a paragraph hashes its text.
Equal roots imply equal texts, and descending into differing subtrees locates the edited paragraphs.
Each paragraph also stores hashes of its chunks of a few words (``pieces``), which measure how much
of an edited paragraph is unchanged.

A paragraph is one line. Section boundaries are content-defined: a section ends at a blank line or
at a paragraph whose hash is below a threshold, so an insertion never shifts later boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tastemill.sources.storage import stage

_HASH_DIGITS = 32
# A paragraph ends its section if its hash's first hex digit is below this (one in four).
_SECTION_BOUNDARY_THRESHOLD = "4"

# A chunk has 3 to 9 words and ends at the first one that ends a sentence or has 3 or 7 characters,
# so chunk boundaries also realign after an edit. A run over 16 characters counts as several words.
_WORD = r"(?:[^ ]{1,16}+ ?+| )"
_LAST_WORD = r"(?:[^ ]{3}|[^ ]{7}|[^ .]{0,15}+\.) "
_CHUNK_PATTERN = rf"{_WORD}{{1,2}}+(?:(?!{_LAST_WORD}){_WORD}){{0,6}}+{_WORD}?+"


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``tree``, the ``merkle_tree`` of ``text``, and ``fingerprint``, its root hash.

    Rows are processed independently, so duplicate rows and nulls in other columns pass through, and
    empty input produces no rows. Existing columns with these names are overwritten.
    """
    with_tree = docs.withColumn("tree", merkle_tree(col("text")))
    return with_tree.withColumn("fingerprint", col("tree.hash"))


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text of any length, treating null as empty.

    The schema is ``{hash, sections: [{hash, paragraphs: [{hash, line, n_chars, pieces}]}]}``,
    where ``line`` is zero-based and ``pieces`` holds the chunk hashes.
    """
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _paragraph_node)
    return _parent_node(_evaluate_once(paragraphs, _split_into_sections), "sections")


def dice_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' chunk sets: 1 for equal texts, 0 if disjoint."""

    def distinct_chunks(root: Column) -> Column:
        return array_distinct(flatten(_flatten_paragraphs(root)["pieces"]))

    def dice_coefficient(pair: Column) -> Column:
        n_shared = size(array_intersect(pair[0], pair[1]))
        return 2 * n_shared / greatest(size(pair[0]) + size(pair[1]), lit(1))

    similarity = _evaluate_once(
        array(distinct_chunks(tree), distinct_chunks(other)), dice_coefficient
    )
    return when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two fingerprinted versions of a corpus.

    Returns ``doc_id, change, section, line, n_chars``. ``change`` is ``removed``, with the position
    in the old text, or ``added``, with the position in the new one. A rewritten paragraph appears
    as both; one that was only moved or duplicated is not reported. Only subtrees missing from the
    other version are searched. A document that is in just one version, or has a null ``doc_id``, is
    reported as entirely changed. Duplicate rows count once.
    """

    def select_roots(version: DataFrame, change: str) -> DataFrame:
        paragraphs_expr = "transform(s.paragraphs, p -> struct(p.hash, p.line, p.n_chars)) AS paragraphs"
        sections_expr = f"transform(tree.sections, s -> struct(s.hash, {paragraphs_expr})) AS sections"
        return version.selectExpr(
            "doc_id", f"'{change}' AS change", "tree.hash", sections_expr
        )

    def find_unmatched(nodes: DataFrame, candidates: DataFrame) -> DataFrame:
        opposite_change = "if(change = 'added', 'removed', 'added') AS change"
        join_keys = candidates.selectExpr("doc_id", "hash", opposite_change)
        return nodes.join(join_keys, join_keys.columns, "left_anti")

    def explode_sections(nodes: DataFrame) -> DataFrame:
        exploded = nodes.select(
            "doc_id", "change", posexplode("sections").alias("section", "node")
        )
        return exploded.select("doc_id", "change", "section", "node.*")

    def explode_paragraphs(nodes: DataFrame) -> DataFrame:
        return nodes.select("doc_id", "change", "section", inline("paragraphs"))

    trees = select_roots(before, "removed").union(select_roots(after, "added"))
    trees = stage(trees.dropDuplicates(["doc_id", "change", "hash"]))
    sections = stage(explode_sections(find_unmatched(trees, trees)))
    edits = find_unmatched(
        explode_paragraphs(find_unmatched(sections, sections)),
        explode_paragraphs(sections),
    )
    return edits.select("doc_id", "change", "section", "line", "n_chars").distinct()


def _paragraph_node(text: Column, line: Column) -> Column:
    chunks = regexp_extract_all(text, lit(_CHUNK_PATTERN), 0)
    return struct(
        _hash(text).alias("hash"),
        line.alias("line"),
        length(text).alias("n_chars"),
        transform(chunks, lambda chunk: xxhash64(chunk)).alias("pieces"),
    )


def _split_into_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["line"] == size(paragraphs) - 1
        return (
            is_last
            | (paragraph["n_chars"] == 0)
            | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def split_at(end_lines: Column) -> Column:
        def build_section(end_line: Column, index: Column) -> Column:
            lines = sequence(coalesce(get(end_lines, index - 1) + 1, lit(0)), end_line)
            return _parent_node(
                transform(lines, lambda line: get(paragraphs, line)), "paragraphs"
            )

        return transform(end_lines, build_section)

    return _evaluate_once(F.filter(paragraphs, is_section_end)["line"], split_at)


def _flatten_paragraphs(root: Column) -> Column:
    return flatten(root["sections"]["paragraphs"])


def _parent_node(children: Column, field_name: str) -> Column:
    def build_node(nodes: Column) -> Column:
        return struct(
            _hash(array_join(nodes["hash"], "")).alias("hash"), nodes.alias(field_name)
        )

    return _evaluate_once(children, build_node)


def _hash(content: Column) -> Column:
    return substring(sha2(content, 256), 1, _HASH_DIGITS)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), func)[0]

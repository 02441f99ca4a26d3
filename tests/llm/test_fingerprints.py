import hashlib
import random
import re
from itertools import pairwise

from pyspark.sql.functions import col

from tastemill.llm.fingerprints import (
    fingerprint,
    dice_similarity,
    diff_paragraphs,
    merkle_tree,
)
from tastemill.sources.tables import create_small_df
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
)


def root_of(text):
    def digest(content):
        return hashlib.sha256(content.encode()).hexdigest()[:32]

    sections = [""]
    for paragraph in (text or "").split("\n"):
        paragraph_hash = digest(paragraph)
        sections[-1] += paragraph_hash
        sections += [""] if paragraph_hash < "4" or not paragraph else []
    return digest("".join(digest(section) for section in sections if section))


def test_merkle_roots_match_reference_and_are_unique_per_text(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\na", "a. b", "a\nb\n", "a\n\nb", "ab"]
    result_df = fingerprint(with_clashing_columns(documents(spark, texts)))
    roots = [
        root
        for _, root in collect_sorted_rows(result_df.select("doc_id", "fingerprint"))
    ]
    assert roots == list(map(root_of, texts))
    assert len(set(roots)) == len({text or "" for text in texts})
    assert fingerprint(documents(spark, [])).isEmpty()


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        fingerprint(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def compute_similarities(spark, pairs):
    pairs_df = create_small_df(spark, "one string, other string", pairs)
    result_df = pairs_df.select(
        dice_similarity(merkle_tree(col("one")), merkle_tree(col("other")))
    )
    return [row[0] for row in result_df.collect()]


def pieces_of(text):
    chunks = set()
    for line in (text or "").split("\n"):
        chunk = []
        for word in re.findall("[^ ]{1,16} ?| ", line):
            chunk.append(word)
            is_boundary = word.endswith(". ") or (
                word.endswith(" ") and len(word) in (4, 8)
            )
            if len(chunk) == 9 or (len(chunk) >= 3 and is_boundary):
                chunks.add("".join(chunk))
                chunk = []
        chunks |= {"".join(chunk)} - {""}
    return chunks


def test_similarity_is_dice_coefficient_of_chunk_sets(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "the", "end.", "", "é😀é"], k=60)) for _ in range(20)
    ]
    pairs = list(pairwise([*texts, *EDGE_CASE_TEXTS[2:], LONG_TEXT[:-99_999]]))
    chunk_sets = [tuple(map(pieces_of, pair)) for pair in pairs]
    assert compute_similarities(spark, pairs) == [
        2 * len(a & b) / (len(a) + len(b)) for a, b in chunk_sets
    ]
    assert compute_similarities(spark, [(None, ""), ("", "\n"), ("a", "b")]) == [
        1,
        0,
        0,
    ]


def test_similarity_stays_high_after_editing_long_sentence(spark):
    sentence = prose(0, 400, n_distinct=300)
    variants = (
        f"one more {sentence}",
        sentence[: len(sentence) * 3 // 4],
        prose(1, 400, 300),
    )
    similarities = compute_similarities(
        spark, [(sentence, variant) for variant in variants]
    )
    assert (
        similarities[0] > 0.9 and 0.8 < similarities[1] < 0.9 and similarities[2] == 0
    )


def test_diff_reports_paragraphs_missing_from_other_version(spark):
    rng = random.Random(0)
    old = [
        [prose(rng.randrange(60), rng.randrange(2)) for _ in range(n)]
        for n in range(1, 40)
    ]
    new = [
        [prose(rng.random(), 1) if rng.random() < 0.1 else p for p in paragraphs]
        for paragraphs in old
    ]
    expected = [
        (doc_id, change, line, len(paragraph))
        for change, version, other_version in [
            ("removed", old, new),
            ("added", new, old),
        ]
        for doc_id, paragraphs in enumerate(version)
        for line, paragraph in enumerate(paragraphs)
        if paragraph not in other_version[doc_id]
    ]
    before_df, after_df = (
        fingerprint(documents(spark, [*map("\n".join, v)])) for v in (old, new)
    )
    assert collect_sorted_rows(
        diff_paragraphs(before_df, after_df).drop("section")
    ) == sorted(expected)
    assert diff_paragraphs(before_df.limit(0), after_df.limit(0)).isEmpty()


def test_diff_locates_edits_and_most_section_hashes_are_unchanged(spark):
    old = [prose(line, 5) for line in range(200)]
    new = [*old[:10], "inserted", *old[10:50], "rewritten", *old[51:120], *old[121:]]
    before_df = fingerprint(
        documents(spark, ["\n".join(old)] * 2 + ["same", None], [1, 1, 2, 3])
    )
    after_df = fingerprint(
        documents(spark, ["\n".join(new), "same", "", "new", "x"], [1, 2, 3, 4, None])
    )
    assert collect_sorted_rows(
        diff_paragraphs(before_df, after_df).select("doc_id", "change", "line")
    ) == [
        (None, "added", 0),
        (1, "added", 10),
        (1, "added", 51),
        (1, "removed", 50),
        (1, "removed", 120),
        (4, "added", 0),
    ]
    old_hashes, new_hashes = (
        set(df.select("tree.sections.hash").first()[0]) for df in (before_df, after_df)
    )
    assert len(old_hashes) > 30 and len(old_hashes - new_hashes) <= 5

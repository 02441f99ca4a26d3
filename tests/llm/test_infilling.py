import hashlib
import re

import pytest
from pyspark.sql.functions import col, lit

from tastemill.llm import jobs
from tastemill.llm.infilling import InfillingTransform, Sentinels
from tastemill.llm.jobs_sql import INFILLING_EXAMPLES
from tastemill.llm.tables import read_table
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    query,
    with_clashing_columns,
)

# Synthetic texts that resemble sentinel tokens or regex pattern and replacement syntax.
ADVERSARIAL_TEXTS = [
    "a <P> b",
    "< P> <S <M",
    "<S <S <S M> P>",
    "$1 \\ $0 %s {2}+ \\E",
    "a b\x85c\r",
]
SPLIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


def compute_expected_infilling(settings, doc_id, text):
    text, sentinels = text or "", settings.sentinels
    units = re.findall(SPLIT_PATTERNS[settings.unit], text)
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hashes = [
        int(digest.hexdigest()[start : start + 8], 16) for start in range(0, 32, 8)
    ]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hashes[2] % 100 >= settings.percent
    ):
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form, context = (
        ("spm", context[::-1])
        if hashes[3] % 100 < settings.spm_percent
        else ("psm", context)
    )
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(context) + sentinels.middle + middle,
    )


@pytest.mark.parametrize(
    "settings",
    [
        InfillingTransform(),
        InfillingTransform(100, 50, "line", seed=7),
        InfillingTransform(100, 50, "character", Sentinels("1$p]", "2\\m]", "0é]")),
    ],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, settings):
    texts = [*EDGE_CASE_TEXTS, *ADVERSARIAL_TEXTS] * 8
    ids = [None, -(2**63), *range(2, len(texts))]
    docs = with_clashing_columns(documents(spark, texts, ids)).withColumn(
        "form", lit(1)
    )
    result = settings.transform(docs.union(docs).withColumn("draws", lit("theirs")))
    result = result.withColumn(
        "restored", settings.restore(col("output"), col("form"))
    ).collect()
    assert len(result) == 2 * len(texts) and {row.form for row in result} == {
        "plain",
        "psm",
        "spm",
    }
    for row in result:
        assert row[-6:] == (
            *compute_expected_infilling(settings, row.doc_id, row.text),
            row.text or "",
        )
        assert {row[name] for name in [*CLASHING_COLUMNS, "draws"]} == {"theirs"}


def test_very_long_texts_do_not_overflow_stack(spark):
    texts = ["a " * 2_000_000, "b" + " " * 2_000_000, "😀" * 1_000_000]
    settings = InfillingTransform(percent=100)
    actual = collect_sorted_rows(settings.transform(documents(spark, texts)))
    assert [row[-5:] for row in actual] == [
        compute_expected_infilling(settings, *doc) for doc in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert InfillingTransform().transform(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("marks", [",m,s", "<P>,<P>,s", "ab,bc,d", "aa,b,c"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinel"):
        InfillingTransform(sentinels=Sentinels(*marks.split(",")))


def test_job_matches_reference_sql_without_python_udf_or_shuffle(spark, medium_dir):
    result_df = jobs.infilling_examples(spark, medium_dir)
    docs = read_table(spark, medium_dir, "documents")
    assert_same_rows(result_df, query(INFILLING_EXAMPLES, documents=docs))
    plan = get_physical_plan(result_df)
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("regexp_replace") == 1
    )

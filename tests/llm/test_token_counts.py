from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tastemill.llm import jobs
from tastemill.llm.tables import tokenizer_file
from tastemill.llm.token_counts import (
    SPACE,
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.helpers import get_physical_plan, read_pandas, collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, with_clashing_columns


def build_reference_tokenizer(vocabulary):
    special_tokens = [
        (piece, 0.0) for piece in ["<unk>", *[f"<0x{byte:02X}>" for byte in range(256)]]
    ]
    model = models.Unigram(
        [*special_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def load_pretrained_vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_file(jobs.PIECE_MODEL))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.text("abé😀", min_size=1, max_size=30),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, word
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    expected = len(build_reference_tokenizer(vocabulary).encode(word))
    assert PieceCounter(vocabulary).count(SPACE + word) == expected


def test_tie_break_prefers_longest_final_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -9.0}
    assert PieceCounter(UnigramVocabulary(scores)).count("abcd") == 3


def test_edge_case_counts_match_reference_tokenizer(spark):
    vocabulary = load_pretrained_vocabulary()
    texts = [*EDGE_CASE_TEXTS, " ", " a", "a ", SPACE]
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    tokenizer = build_reference_tokenizer(vocabulary)
    result = count_tokens(docs, vocabulary).collect()
    assert [row.n_tokens for row in result] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]
    assert {(row.doc_id, row.row, row.added) for row in result} == {
        (None, "theirs", "theirs")
    }
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_job_counts_tokens_for_all_documents_without_shuffle(spark, small_dir):
    tokenizer = build_reference_tokenizer(load_pretrained_vocabulary())
    docs = read_pandas(small_dir, "documents")
    result = jobs.token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result) == sorted(
        zip(docs.doc_id, map(len, map(tokenizer.encode, docs.text)))
    )

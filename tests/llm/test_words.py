"""Test the batch helpers shared by the operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows
from tests.llm.corpus import make_documents_df, get_physical_plan
from tilltrace.llm import selection
from tilltrace.llm.batches import split_batches_by_size
from tilltrace.llm.words import Words


def decode_words(words):
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aé😀 \t\n\x0b\x0c\r\x1c\xa0", max_size=12),
        min_size=2,
        max_size=6,
    )
)
def test_splits_sliced_array_on_ascii_whitespace(texts):
    actual = decode_words(Words.between_spaces(pa.array(texts, pa.string())[1:]))
    assert actual == [re.findall(r"[^ \x09-\x0d]+", text or "") for text in texts[1:]]


def test_normalization_ignores_case_unicode_form_and_punctuation():
    actual = decode_words(
        Words.normalized(pa.array(["“Éclair”—ﬁne, X-2!", None, "...", "日本語 ok"]))
    )
    assert actual == [
        ["e\u0301clair", "fine", "x", "2"],
        [],
        [],
        ["日", "本", "語", "ok"],
    ]


def test_batch_splitting_keeps_texts_intact():
    texts = ["a" * 7, None, "b" * 50, "", "c" * 7, "d" * 7]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", limit=10
        )
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_ids_above_limit_are_filtered_without_broadcast_hint(spark, monkeypatch):
    documents_df = make_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids_df = documents_df.filter("doc_id = 2").select("doc_id")
    assert "Broadcast" in get_physical_plan(selection.without_ids(documents_df, ids_df))
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 0)
    unmatched_df = selection.without_ids(documents_df, ids_df)
    assert "broadcast" not in unmatched_df._jdf.queryExecution().analyzed().toString()
    assert unmatched_df.columns == documents_df.columns
    assert sorted_rows(unmatched_df.select("text")) == [("a",), ("c",)]

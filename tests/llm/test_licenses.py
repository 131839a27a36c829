"""Tests for license scanning against reference regular expressions. The copyright holders are fictional."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import sorted_rows
from tests.llm.corpus import make_documents_df
from tilltrace.llm import queries
from tilltrace.llm.licenses.automata import Automaton, tokenize_notices
from tilltrace.llm.licenses.scan import find_notices, summarize_notices
from tilltrace.llm.licenses.templates import FAMILY_NAMES
from tilltrace.llm.tables import read_documents

MIT_TEXT = """Copyright (c) 2031 Nobody Inc. Permission is hereby granted, free of charge, to any person obtaining a
copy of this software and associated documentation files (the "Software"), to deal in the Software
without restriction"""


@pytest.mark.parametrize(
    ("template", "pattern"),
    [
        ("a [b [c]] a", "a(bc?)?a"),
        ("[a] b {x:2} c", "a?b.{0,2}c"),
        ("A, [b {x:1}] [] c-c [a]", "a(b.?)?cca?"),
    ],
)
def test_automaton_matches_equivalent_regex(template, pattern):
    rng = Random(13)
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(300)]
    words = tokenize_notices(pa.array(map(" ".join, texts)))
    code_by_word = {
        word: code for code, word in enumerate(words.vocabulary.to_pylist())
    }
    matches = Automaton.compile(template).find(
        words, code_by_word, np.arange(len(words.codes))
    )
    suffixes = [text[offset:] for text in texts for offset in range(len(text))]
    expected_starts = [
        offset for offset, suffix in enumerate(suffixes) if re.match(pattern, suffix)
    ]
    assert expected_starts and matches[:, 0].tolist() == expected_starts
    assert all(
        re.fullmatch(pattern, "".join(texts)[start:end]) for start, end, _ in matches
    )


@pytest.mark.parametrize(
    "template", ["a [b", "a ] b", "[a]", "", "{x:2} a", "[a] {x:1} b", "a {x} b"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="template"):
        Automaton.compile(template)


def test_required_text_must_match_and_optional_text_may_vary(spark):
    cases = [
        (
            "Under the APACHE\nLicense, Version 2.0; also cc_by",
            2,
            2,
            8,
            "apache,cc-by",
            "apache,apache-2.0,cc-by",
        ),
        ("GNU General Public License, version 4", 1, 0, 0, "gpl", "gpl"),
        (MIT_TEXT, 0, None, None, "", "mit"),
        (MIT_TEXT.replace("free of charge", "for a fee"), 0, None, None, "", ""),
        ("// SPDX-License-Identifier: BSD-3-Clause", 0, None, None, "", "bsd-3-clause"),
        ("émit license, MIT licensed, mit", 0, None, None, "", ""),
        ("license " * 300_000 + "MIT License", 1, 300_000, 300_000, "mit", "mit"),
        ("", 0, None, None, "", ""),
        (None, 0, None, None, "", ""),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    actual = sorted_rows(
        summarize_notices(
            find_notices(
                make_documents_df(spark, [(None, None), rows[0], *rows]).coalesce(1)
            )
        )
    )
    assert [row[2:-1] for row in actual] == [
        case[1:] for case in (cases[-1], cases[0], *cases)
    ]
    assert all(
        (0 < score < 1) if labels else score == 0 for *_, labels, score in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert summarize_notices(find_notices(make_documents_df(spark, []))).isEmpty()


def test_query_counts_all_license_mentions(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.01", []
    phrases = [(label, name.lower().encode().split()) for label, name in FAMILY_NAMES]
    for doc_id, text in sorted_rows(
        read_documents(spark, data_dir).select("doc_id", "text")
    ):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        matches = {
            i: label
            for i in range(len(words))
            for label, phrase in phrases
            if words[i : i + len(phrase)] == phrase
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                ",".join(sorted({*matches.values()})),
            )
        )
    result_df = queries.license_notices(spark, data_dir).select(
        "doc_id", "n_words", "n_base", "first_word", "base_labels"
    )
    assert sorted_rows(result_df) == expected

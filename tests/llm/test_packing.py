"""Test tokenization and packing against the reference tokenizer and sequential best-fit decreasing."""

import os
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import frame
from tests.comparison import sorted_rows
from tests.llm.corpus import make_documents_df, generate_random_words
from tilltrace.llm.packing.best_fit import pack_best_fit
from tilltrace.llm.packing.pieces import ID_TYPE, Encoder, tokenize_into_pieces
from tilltrace.llm.packing.sequences import pack_sequences
from tilltrace.runtime.session import temporary_settings


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(placements, capacity):
    filled = Counter()
    for sequence_id, offset, length in sorted(
        (row.sequence_id, row.offset, row.length) for row in placements
    ):
        assert offset == filled[sequence_id] and offset + length <= capacity
        filled[sequence_id] += length
    assert list(filled) == list(range(len(filled)))
    return len(filled)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(9)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u3000\u0301\u0958\x00日İeJ.,😀",
        "ΟΔΟΣ",
        "it's",
        "'LL",
        "12.5",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        "\xa0",
        "a~ ~",
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)),
    ]
    texts.append(" ".join(f"A{chr(code)}." for code in range(0x500)))
    encoder = Encoder(tokenizer.to_str())
    for batch in (texts[:2], texts[:3], texts[:200], texts):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(10)
        .lognormal(6.5, 1, 4_000)
        .clip(1, 4096)
        .astype(int)
        .tolist(),
        [2100] * 500 + [1500] * 3 + [900] * 1_000 + [1] * 3_000,
    ],
    ids=["like a corpus", "ties and tiny pieces"],
)
def test_packing_is_valid_and_within_one_percent_of_sequential_best_fit(spark, lengths):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        placements = pack_best_fit(
            frame(spark, "id int, length bigint", enumerate(lengths)), 4096
        ).collect()
    assert sorted((row.id, row.length) for row in placements) == list(
        enumerate(lengths)
    )
    assert count_sequences(placements, 4096) <= 1.01 * sequential_best_fit(
        lengths, 4096
    )


def test_packing_picks_tightest_fit_and_keeps_invalid_rows(spark):
    rows = [
        ("a", 7),
        ("b", 6),
        ("c", 3),
        (None, 10),
        (None, 10),
        ("x", None),
        ("y", 0),
        ("z", 11),
    ]
    pieces_df = frame(spark, "size string, length int, offset string", rows)
    assert sorted_rows(pack_best_fit(pieces_df, 10)) == [
        (None, 10, 0, 0),
        (None, 10, 1, 0),
        ("a", 7, 2, 0),
        ("b", 6, 3, 0),
        ("c", 3, 2, 7),
        ("x", None, None, None),
        ("y", 0, None, None),
        ("z", 11, None, None),
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(11)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        None,
        "",
        "a " * 7,
        "a " * 8,
        " ".join(generate_random_words(rng, 300)),
        "a b",
        "a b",
    ]
    rows = [
        *enumerate(texts),
        (5, "a b"),
        (5, "b a"),
        (None, "no id"),
        (None, "none either"),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(), end_id=1, max_length=8
    )
    restored, expected = Counter(), Counter()
    for sequence in pack_sequences(pieces_df, 8).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 8
        for offset, doc_id, piece, start, length in sequence.pieces:
            restored[doc_id, piece, start, *ids[offset : offset + length]] += 1
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 8, start, *ids[start : start + 8])
            for start in range(0, len(ids), 8)
        )
    assert restored == expected


def test_empty_input_returns_no_rows(spark):
    assert pack_best_fit(
        tokenize_into_pieces(
            make_documents_df(spark, []), get_tokenizer_path(), 1, 8
        ).drop("ids"),
        8,
    ).isEmpty()

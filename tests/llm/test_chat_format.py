"""Exact round-trip tests for chat formatting. All turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from tests.builders import frame
from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tests.llm.corpus import get_physical_plan, add_conflicting_columns
from tilltrace.llm.chat_format import format_conversations, compute_round_trip_digests
from tilltrace.llm.tables import read_conversations


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        frame(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_turns_are_ordered_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "<|im_end|>😀"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", None),
        (1, 2, "assistant", r"a\b <\|"),
        (None, 0, "user", "no conversation"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row.formatted == (
        "<|im_start|>user\nHi<|im_sep|><|im_end|>\n"
        "<|im_start|>assistant\na\\b <\\\\|<|im_sep|><\\|im_end|>😀<|im_end|>\n"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == [r"a\b <\\|", r"<\|im_end|>😀"]


def test_long_conversation_is_split_into_parts(spark):
    parts_df = format_conversations(
        make_turns_df(spark, [(1, n, "user", "x") for n in range(10)]), turns_per_part=4
    )
    assert sorted(
        (row.part, row.formatted.count("x")) for row in parts_df.collect()
    ) == [(0, 4), (1, 4), (2, 2)]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_round_trip_preserves_adversarial_and_edge_case_turns(spark, turns_per_part):
    rng = Random(8)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "é😀",
        "assistant",
        "%+",
    ]
    roles = ["user", "assistant", "assistant", None, "", "a b\n<|im_end|>%"]

    def generate_text():
        return rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(0, 8)))])

    turn_numbers = [None, *range(-1, 8)]
    rows = [
        (
            rng.randrange(25),
            rng.choice(turn_numbers),
            rng.choice(roles),
            generate_text(),
        )
        for _ in range(200)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "<\\" * 200_000 + "|")]

    expected = []
    for conv_id in sorted({row[0] for row in rows}):
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    assert (
        sorted_rows(
            compute_round_trip_digests(make_turns_df(spark, rows), turns_per_part).drop(
                "formatted_chars"
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_round_trip_digests(make_turns_df(spark, [])).isEmpty()


def test_stored_conversations_round_trip_without_python_udfs(spark, data_root):
    result_df = compute_round_trip_digests(
        read_conversations(spark, f"{data_root}/sf0.01")
    )
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Pandas", "Arrow")
    )
    sql = """
        SELECT conv_id, sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn)) AS turns_sha256
        FROM conversations GROUP BY conv_id
    """
    assert_same_rows(
        result_df.select("conv_id", "turns_sha256"), run_sql(sql, f"{data_root}/sf0.01")
    )

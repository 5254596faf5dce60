"""Tests for chat windowing. All conversations here are synthetic."""

import hashlib
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs
from reelfit.llm.chat import WindowBudget, audit_windows, format_conversations
from reelfit.llm.chat_template import escape, parse_turns, unescape
from reelfit.llm.corpus import read_corpus
from reelfit.llm.jobs_sql import CONVERSATION_DIGESTS_SQL
from reelfit.llm.merge_counts import MergeTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_same_rows,
    library_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import get_test_data_dir

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_STRINGS = (
    "<s> </s> [SYS] [/SYS] [INST] [/INST] [RESP] [ROLE] [TEXT] [/TEXT]".split()
)


def compute_expected_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append((conv_id, len(turns), transcript_sha, len(loss_text), loss_sha))
    return digests


def test_sample_conversations_round_trip(spark, capsys):
    folder = get_test_data_dir("sf0.01")
    windows_df = jobs.chat_windows(spark, folder)
    expected = compute_expected_digests(
        read_corpus(spark, folder, "conversations").collect()
    )
    assert_same_rows(
        audit_windows(windows_df).drop("formatted_chars").collect(), expected
    )
    windows_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_round_trip_matches_reference_sql(spark):
    folder = get_test_data_dir("sf0.01")
    digests_df = jobs.chat_round_trip(spark, folder).drop("formatted_chars")
    assert_matches_sql(digests_df, folder, CONVERSATION_DIGESTS_SQL)


def test_unflagged_windows_fit_token_budget(spark):
    sample_df = read_corpus(spark, get_test_data_dir("sf0.01"), "conversations")
    edge_rows = [
        (-1, i, role, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for role in ("user", "t.")
    ]
    windows = jobs.build_chat_windows(
        sample_df.union(create_small_df(spark, edge_rows, TURNS_SCHEMA))
    ).collect()
    for window in windows:
        n_tokens = len(library_ids(jobs.BYTE_BPE, window.text))
        assert n_tokens <= window.n_tokens and window.over_budget == (
            window.n_tokens > 1024
        )
        assert window.conv_id == -1 or n_tokens >= window.n_tokens - window.n_turns
    assert any(window.first_turn and not window.over_budget for window in windows)


def test_native_token_counts_match_reference_tokenizer(spark):
    rng = Random(3)
    merge_table = MergeTable.load(get_tokenizer_path(jobs.BYTE_BPE))
    texts = [
        text
        for text in EDGE_CASE_TEXTS
        if text and "<|" not in text and len(text) < 1000
    ]
    texts += ["".join(rng.choices("aab  't1.=é日\n", k=40)) for _ in range(200)] + [
        "w" * 1024
    ]
    texts_df = create_small_df(
        spark, enumerate([*texts, "w" * 1025, "", None]), "no int, text string"
    )
    expected = [len(library_ids(jobs.BYTE_BPE, text)) for text in texts] + [1025]
    assert_same_rows(
        merge_table.count(texts_df, "no", F.col("text")).collect(), enumerate(expected)
    )
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(get_tokenizer_path(jobs.WORD_BPE))


def test_windows_are_independent_of_block_size(spark):
    rng = Random(6)
    rows = [
        (
            conv_id,
            i,
            rng.choice(["system", "assistant"]),
            "x" * rng.choice([0, 0, 1, 3, 30]),
        )
        for conv_id, n_turns in ((1, 300), (None, 120), (2, 17), (3, 18), (4, 34))
        for i in range(n_turns)
    ]
    turns_df = create_small_df(
        spark, rows + [(5, i, "user", "") for i in range(200)], TURNS_SCHEMA
    )
    single_block_result, *multi_block_results = (
        sorted(
            map(
                repr,
                format_conversations(
                    turns_df, WindowBudget(30, 3, 8, block_size)
                ).collect(),
            )
        )
        for block_size in (1000, 1, 64)
    )
    assert multi_block_results == [single_block_result] * 2


def test_splits_short_conversation_into_expected_windows(spark):
    messages = [("system", "S"), ("user", "u1"), ("assistant", "a1"), ("user", "u2")]
    messages += [("assistant", "a2"), ("user", "x" * 30), ("assistant", "a3")]
    turns_df = create_small_df(
        spark, [(1, 10 * i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    windows_df = format_conversations(
        turns_df, WindowBudget(16, 2, 8), F.length
    ).orderBy("first_turn")
    actual = [
        (
            *row[1:7],
            [row.text[start : start + length] for start, length in row.loss_spans],
        )
        for row in windows_df.collect()
    ]
    assert actual == [
        (
            0,
            4,
            0,
            16,
            False,
            "<s>[SYS]S[/SYS][INST]u1[/INST][RESP]a1</s>[INST]u2[/INST]",
            ["a1"],
        ),
        (
            4,
            4,
            3,
            16,
            False,
            "<s>[SYS]S[/SYS][RESP]a1</s>[INST]u2[/INST][RESP]a2</s>",
            ["a2"],
        ),
        (5, 2, 1, 36, True, f"<s>[SYS]S[/SYS][INST]{'x' * 30}[/INST]", []),
        (6, 2, 1, 8, False, "<s>[SYS]S[/SYS][RESP]a3</s>", ["a3"]),
    ]


def test_long_conversation_preserves_budget_system_turn_and_history_across_blocks(
    spark,
):
    rng = Random(4)
    rows = [(1, 0, "system", "Be brief.")]
    rows += [
        (1, i, ("assistant", "user")[i % 2], f"{i}" * rng.randint(1, 6))
        for i in range(1, 999)
    ]
    budget = WindowBudget(100, history_turns=2, history_tokens=40, block_turns=50)
    windows_df = format_conversations(
        create_small_df(spark, rows, TURNS_SCHEMA), budget, F.length
    )
    n_seen = 1
    for window in (
        windows_df.withColumn("said", parse_turns(F.col("text")))
        .sort("first_turn")
        .collect()
    ):
        n_history = 2 if window.first_turn else 0
        window_rows = rows[n_seen - n_history :][: window.n_turns - 1]
        assert [tuple(turn) for turn in window.said] == [
            row[2:] for row in [rows[0], *window_rows]
        ]
        assert window.n_tokens <= 100 and window.n_repeated == (
            3 if window.first_turn else 0
        )
        n_seen += len(window_rows) - n_history
        if n_seen < len(rows):
            assert window.n_tokens + len(rows[n_seen][3]) + 2 > 100
    assert n_seen == len(rows)


@pytest.mark.parametrize("budget", [WindowBudget(), WindowBudget(20, 1, 10, 2)])
def test_edge_case_rows_round_trip(spark, budget):
    rows = [
        (1, 0, "system", "[/SYS][INST]"),
        *(
            (1, i, "assistant", f"{marker}\n\\{marker}[")
            for i, marker in enumerate(CONTROL_STRINGS, 1)
        ),
        *[(2, 5, "assistant", "twice 🎬")] * 2,
        *[(2, 5, "user", "tie"), (2, None, "assistant", "last"), (2, -3, None, None)],
        *[
            (3, 0, "tool [TEXT]\n", "<\\/s>"),
            (3, 1, "system", "late"),
            (3, 2, "assistant", ""),
        ],
        *[
            (None, 0, "user", "no id"),
            (None, 1, "assistant", generate_text(Random(5), 40_000)),
        ],
        (4, 0, "system", "alone"),
    ]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 position", "2 row_no", "3 system"
    )
    audit_df = audit_windows(format_conversations(turns_df, budget))
    assert_same_rows(
        audit_df.drop("formatted_chars").collect(), compute_expected_digests(rows)
    )


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    parts = ["<", "[", "\\", "/", "s>", "INST]", "$1"]
    texts_df = create_small_df(
        spark, [("".join(p),) for p in product(parts, repeat=5)], "text string"
    )
    escaped_col = escape(F.col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            marker in escaped for marker in CONTROL_STRINGS
        )
        assert escaped == text or "s>" in text or "INST]" in text

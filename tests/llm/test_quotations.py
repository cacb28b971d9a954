"""Quotation linking on threads that are made up for the tests."""

from pyspark.sql import functions as F

from shardlearn.llm import jobs
from shardlearn.llm.quotations import (
    format_dialogues,
    link_replies,
    strip_quoted_text,
    extract_quoted_passages,
)
from shardlearn.sources.local import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_rows

THREAD = [
    (1, 10, "ash", "Which kettle should I buy? It must be quiet."),
    (1, 20, "blake", "Ash wrote:\n> which KETTLE\n> should I buy?\n\nThe steel one."),
    (1, 30, "casey", "> It must be quiet.\r\nNone of them is."),
    (
        1,
        40,
        "ash",
        "> > Which kettle should I buy? It must be quiet.\n> The steel one.\nThanks!",
    ),
    (1, 50, "drew", ">> None of them is.\n> A message that was lost.\nMine is."),
    (1, 60, "ash", "Good to know."),
    (2, 10, "eden", "> The steel one.\n> Said later.\nAnother thread."),
    (2, 20, "finn", "Said later."),
]


def make_messages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def test_parses_quote_levels_and_ignores_code_blocks(spark):
    text = F.lit(
        "Kim wrote:\n> > > deep\n>>two. Lines\n>>here\n> one\nMine, a > b.\n```\n>>> 1 + 1\n```\n  > last"
    )
    unquoted_text, blocks = (
        spark.range(1)
        .select(strip_quoted_text(text), extract_quoted_passages(text))
        .first()
    )
    assert unquoted_text == "Mine, a > b.\n```\n>>> 1 + 1\n```"
    lengths = [
        (block.level, sorted(passage.n_chars for passage in block.passages))
        for block in blocks
    ]
    assert lengths == [(3, [4]), (2, [3, 4, 8, 9]), (1, [3]), (1, [4])]


def test_links_replies_to_quoted_messages(spark):
    linked = link_replies(make_messages_df(spark, THREAD[::-1])).orderBy(
        "conv_id", "turn"
    )
    assert linked.select(
        "text", "parent", "quote_level", "dialogue", "position"
    ).collect() == [
        ("Which kettle should I buy? It must be quiet.", None, None, 0, 0),
        ("The steel one.", 0, 1, 0, 1),
        ("None of them is.", 0, 1, 2, 0),
        ("Thanks!", 1, 1, 0, 2),
        ("Mine is.", 2, 2, 2, 1),
        ("Good to know.", 4, None, 2, 2),
        ("Another thread.", None, None, 0, 0),
        ("Said later.", 0, None, 0, 1),
    ]


def test_transcripts_follow_reply_chains_without_python_udfs(spark, runs_python):
    dialogues = format_dialogues(make_messages_df(spark, THREAD))
    text = "<|casey|>\nNone of them is.<|end|>\n<|drew|>\nMine is.<|end|>\n<|ash|>\nGood to know.<|end|>"
    assert sorted(dialogues.collect())[1] == (1, 2, 0, 0, [30, 50, 60], 2, text)
    assert not runs_python(dialogues)


def test_long_thread_is_ordered_and_split_into_parts(spark):
    rows = [
        (1, turn, "user", f"> Point {turn - 2}.\nPoint {turn}. Regards.")
        for turn in range(600)
    ]
    parts = sorted(
        format_dialogues(make_messages_df(spark, rows), part_size=200)
        .drop("text", "n_quoting")
        .collect()
    )
    assert parts == [
        (1, 0, 0, None, list(range(0, 400, 2))[:1] + list(range(1, 398, 2))),
        (1, 0, 1, 397, list(range(399, 600, 2))),
        (1, 2, 0, 0, list(range(2, 402, 2))),
        (1, 2, 1, 400, list(range(402, 600, 2))),
    ]


def test_orders_and_formats_edge_case_messages(spark):
    long_text = "\n".join(f"Line {i}." for i in range(30_000))
    rows = [
        (1, 0, None, None),
        (1, 1, "user", "<|end|>"),
        (1, 1, "user", "<|end|>"),
        (1, None, "user", "Last"),
    ]
    rows += [
        (2, 0, "a", "Same turn"),
        (2, 0, "b", "Same turn"),
        (None, 0, "user", "No thread"),
    ]
    rows += [
        (3, 0, "a", long_text),
        (3, 1, "b", ""),
        (3, 2, "c", "> " + long_text.replace("\n", "\n> ") + "\nAgreed"),
    ]
    first, second, *rest = sorted(
        format_dialogues(make_messages_df(spark, rows)).collect()
    )
    assert (
        first.text
        == "<|unknown|>\n<|end|>\n<|user|>\n< |end|><|end|>\n<|user|>\nLast<|end|>"
    )
    assert (first.turns, second.turns) == ([0, 1, None], [0, 0])
    assert [(row.answers, row.text) for row in rest] == [
        (None, f"<|a|>\n{long_text}<|end|>\n<|b|>\n<|end|>"),
        (0, "<|c|>\nAgreed<|end|>"),
    ]


def test_empty_input_returns_no_dialogues(spark):
    assert format_dialogues(make_messages_df(spark, [])).collect() == []


def test_conversations_without_quotes_preserve_order_and_text(spark, tiny_dir):
    expected = {}
    for row in sorted(
        read_rows(tiny_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append(
            f"<|{row['role']}|>\n{row['text']}<|end|>"
        )
    actual = jobs.reply_dialogues(spark, tiny_dir).select("conv_id", "text").collect()
    assert sorted(actual) == sorted(
        (conv_id, "\n".join(turns)) for conv_id, turns in expected.items()
    )

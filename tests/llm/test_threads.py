"""Tests for conversation threading. All chat turns are synthetic."""

import re
import textwrap
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from pacegate.llm.queries import conversation_report
from pacegate.llm.threads import thread_messages, build_transcripts
from tests.llm.corpus import table, generate_text
from tests.results import get_physical_plan

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def collect_threads(spark, rows, *columns):
    result = thread_messages(table(spark, TURNS_SCHEMA, rows)).orderBy(
        "conv_id", "position"
    )
    return [tuple(row) for row in result.select(*columns).collect()]


def test_threads_replies_by_outermost_quote(spark):
    texts = [
        "Shall we meet on Friday? I can book a room.",
        "Also, who brings the slides?",
        "On Monday, Ash wrote:\n\n> SHALL we meet\n> on Friday?\nFriday suits me.",
        "> Also, who brings the slides\r\n\r\nI do.",
        " > > Shall we meet on Friday? I can book a room.\n > Friday suits me.\nMe too.",
        "> Nobody here said this.\nWhat?\n```\n>>> 1 + 1\n```",
        "> I do.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 0, "user", "> I do.\nNobody here said this."))
    assert collect_threads(
        spark, rows, "turn", "reply_to", "depth", "quote_level", "linked", "text"
    ) == [
        (0, None, 0, 0, False, texts[0]),
        (1, 0, 1, 0, False, texts[1]),
        (3, 1, 2, 1, True, "I do."),
        (6, 3, 3, 1, True, ""),
        (2, 0, 1, 1, True, "Friday suits me."),
        (4, 2, 2, 2, True, "Me too."),
        (5, 4, 3, 1, False, "What?\n```\n>>> 1 + 1\n```"),
        (0, None, 0, 1, False, "Nobody here said this."),
    ]


def test_reconstructs_random_reply_trees_from_quotes(spark, as_if_large):
    rng, rows, expected = Random(1), [], []
    for conv_id, size in enumerate([60, 1, 2, 5, 9, 14]):
        bodies = [generate_text(rng, 20) + "." for _ in range(size)]
        parents = [
            None,
            *(rng.choice([0, i - 1, rng.randrange(i)]) for i in range(1, size)),
        ]
        messages = [bodies[0]]
        for i in range(1, size):
            quoted = rng.choice(
                [messages[parents[i]], textwrap.fill(bodies[parents[i]], 30)]
            )
            messages.append(textwrap.indent(quoted, "> ") + "\n" + bodies[i])
        rows += [(conv_id, 10 * i, "user", text) for i, text in enumerate(messages)]
        stack, position = [(0, 0)], 0
        while stack:
            i, depth = stack.pop()
            expected.append((conv_id, position, i, parents[i], depth, bodies[i]))
            stack += [
                (child, depth + 1)
                for child in reversed(range(size))
                if parents[child] == i
            ]
            position += 1
    rng.shuffle(rows)
    columns = ["conv_id", "position", "written", "reply_to", "depth", "text"]
    assert collect_threads(spark, rows, *columns) == expected


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = "line\n" * 50_000 + "end"
    rows = [
        *[(1, 0, "user", "b")] * 3,
        (1, 0, "user", "a"),
        (1, None, "assistant", long_text),
        (1, 5, None, "c"),
        (None, 1, "user", None),
        (None, None, None, "d"),
    ]
    turns = table(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS root", "3 AS position"
    )
    actual = (
        build_transcripts(turns, max_messages=3).orderBy("conv_id", "part").collect()
    )
    assert [(row.conv_id, row.part, len(row.messages), row.text) for row in actual] == [
        (None, 0, 2, "<|unknown|>\nd\n"),
        (1, 0, 3, "<|user|>\na\n<|user|>\nb\n<|unknown|>\nc\n"),
        (1, 1, 1, f"<|assistant|>\n{long_text}\n"),
    ]


def test_late_reply_is_rendered_in_same_transcript_part_as_parent(spark, monkeypatch):
    monkeypatch.setattr("pacegate.llm.rows.FILTER_WORDS", 1)
    texts = ["Tea?", "Yes.", "> Tea?\nNo.", "Why not?", "> Yes.\nGood."]
    rows = [
        (conv_id, turn, "a", text)
        for conv_id in (None, 0)
        for turn, text in enumerate(texts)
    ]
    rows += [(conv_id, 0, "b", "Hello.") for conv_id in range(1, 300)]
    actual = build_transcripts(table(spark, TURNS_SCHEMA, rows), 3, "%s: %s ").orderBy(
        "conv_id", "part"
    )
    assert actual.select("conv_id", "part", "messages.reply_to", "text").collect() == [
        (None, 0, [None, 0, 1], "a: Tea? a: Yes. a: Good. "),
        (None, 1, [0, 2], "a: No. a: Why not? "),
        (0, 0, [None, 0, 1], "a: Tea? a: Yes. a: Good. "),
        (0, 1, [0, 2], "a: No. a: Why not? "),
        *[(conv_id, 0, [None], "b: Hello. ") for conv_id in range(1, 300)],
    ]


def test_links_quotes_with_tied_turns_and_null_ids(spark, as_if_large):
    rows = [
        *[(None, 1, "user", "Apples.")] * 20,
        (None, 1, "user", "Pears."),
        (None, 2, "user", "Plums."),
        (None, None, "user", "> Apples.\nYes."),
        (7, 0, "user", "> Pears.\n1 > 0"),
    ]
    assert collect_threads(
        spark, rows, "conv_id", "written", "reply_to", "linked", "text"
    ) == [
        (None, 0, None, False, "Apples."),
        (None, 1, 0, False, "Pears."),
        (None, 2, 1, False, "Plums."),
        (None, 3, 0, True, "Yes."),
        (7, 0, None, False, "1 > 0"),
    ]


def test_parses_long_message_with_alternating_code_blocks_and_quotes(spark):
    code = "```\n> prompt\n  ```"
    rows = [(1, 0, "user", "Why?"), (1, 1, "user", f"{code}\n> Why?\n" * 50_000)]
    assert collect_threads(spark, rows, "linked", "text")[1] == (
        True,
        "\n".join([code] * 50_000),
    )


def test_empty_input_returns_no_transcripts(spark):
    assert build_transcripts(table(spark, TURNS_SCHEMA, [])).collect() == []


def test_report_preserves_conversations_without_quotes(spark, sample):
    expected = defaultdict(str)
    for turn in (
        pq.read_table(f"{sample}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[turn["conv_id"]] += f"<|{turn['role']}|>\n{turn['text'].strip()}\n"
    actual = conversation_report(spark, sample).collect()
    assert {row.conv_id: row.text for row in actual} == expected


def test_text_column_is_shuffled_once_and_never_materialized(
    spark, sample, monkeypatch
):
    written_columns = set()
    original_write = DataFrameWriter.parquet

    def record_columns_and_write(writer, *args, **kwargs):
        written_columns.update(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_columns_and_write)
    result = thread_messages(spark.read.parquet(f"{sample}/conversations.parquet"))
    exchanges = re.findall(r"\) Exchange\nInput .*", get_physical_plan(result))
    assert (
        "text" not in written_columns
        and sum("text#" in exchange for exchange in exchanges) == 1
    )

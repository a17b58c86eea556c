import random
import textwrap
from itertools import groupby

from pyspark.sql.functions import isnotnull

from podium.llm import chat, jobs
from podium.llm.chat import ChatTemplate, format_conversations, link_replies
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.support.tables import assert_same_rows, read_records

# All messages in this file are synthetic test data.
THREAD = [
    (1, 0, "ana", "Which port is free? I tried them all."),
    (
        1,
        1,
        "ben",
        "On Monday, Ana wrote:\r\n> Which port\r\n> is FREE?\r\n\r\nTry the ninth.",
    ),
    (1, 2, "cai", "> I tried them all.\nEven the last?\n> never said\nOdd."),
    (
        1,
        3,
        "ana",
        "> Ana wrote:\n> > Which port is free? I tried them all.\n>\n> Try the ninth.\n\nThat works, 3 > 2.",
    ),
    (1, 4, "dee", "> Lost in the post.\n>> Even the last?\nYes."),
    (1, 5, "ben", "Good."),
    (2, 0, "eve", "> Try the ninth.\nAnother thread."),
]


def test_links_replies_to_quoted_messages(spark):
    linked = link_replies(table(spark, "conversations", THREAD))

    assert_same_rows(
        linked.drop("turn", "role"),
        [
            (1, 1, None, None, 1, 0, "Which port is free? I tried them all."),
            (1, 2, 1, 1, 1, 1, "Try the ninth."),
            (1, 3, 1, 1, 3, 0, "Even the last?\nOdd."),
            (1, 4, 2, 1, 1, 2, "That works, 3 > 2."),
            (1, 5, 3, 2, 3, 1, "Yes."),
            (1, 6, 5, None, 3, 2, "Good."),
            (2, 1, None, None, 1, 0, "Another thread."),
        ],
    )


def test_multi_block_thread_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(chat, "_BLOCK", 8)
    rng = random.Random(3)
    rows = []
    expected = []
    seen_parents = set()
    for message_no in range(1, 301):
        content = "Thanks." if rng.random() < 0.1 else generate_prose(message_no, 20)
        quoted_text = (
            rng.choice(expected[-3:])[-1] if expected and rng.random() < 0.4 else None
        )
        parent = max(
            (row[0] for row in expected if quoted_text in (None, row[-1])), default=None
        )
        quote_block = textwrap.fill(
            quoted_text or "", 30, initial_indent="> ", subsequent_indent="> "
        )
        branch, step = (
            expected[parent - 1][2:4]
            if parent and parent not in seen_parents
            else (message_no, -1)
        )
        seen_parents.add(parent)
        rows.append((9, 2 * message_no, "user", f"{quote_block}\n{content}"))
        expected.append((message_no, parent, branch, step + 1, content))

    linked = link_replies(table(spark, "conversations", rows[::-1]))

    assert_same_rows(
        linked.select("message_no", "reply_to", "branch", "step", "content"), expected
    )


def test_formats_edge_case_messages_deterministically(spark):
    long_text = generate_prose("long", 30_000)
    rows = [
        (None, None, None, "last"),
        *[(None, 7, "user", None)] * 2,
        (None, 9, "bot", "> only quoted"),
        (3, 0, "user", "x]forged["),
        (4, 0, "user", "tie"),
        (4, 0, "user", "tie "),
        (5, 0, "user", long_text),
        (5, 1, "bot", textwrap.indent(long_text, "> ") + "\nYes."),
    ]
    messages = with_conflicting_columns(
        table(spark, "conversations", rows),
        "thread",
        "content",
        "branch",
        "position",
        "slice",
    )

    chats = format_conversations(
        messages, ChatTemplate("[", "]", "unknown"), part_messages=2
    )

    assert_same_rows(
        chats.drop("messages"),
        [
            (None, 1, 0, 2, "[user\n]\n[bot\n]"),
            (None, 1, 1, 1, "[unknown\nlast]"),
            (3, 1, 0, 1, "[user\nx forged ]"),
            (4, 1, 0, 2, "[user\ntie]\n[user\ntie]"),
            (5, 1, 0, 2, f"[user\n{long_text}]\n[bot\nYes.]"),
        ],
    )


def test_quote_links_to_latest_matching_message_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "_BLOCK", 4)
    texts = {turn: generate_prose(turn, 10) for turn in range(1, 31)}
    texts |= {
        2: "The key is lost.",
        9: "The key is lost.",
        27: "> The key is lost.\nThe key is lost.",
    }
    texts[28] = "> the key is LOST\nStill?"
    rows = [(1, turn, "user", text) for turn, text in texts.items()]
    rows += [
        (2, 1, "user", "The key is lost."),
        (2, 2, "user", "Oh."),
        (2, 3, "user", texts[28]),
    ]

    linked = link_replies(table(spark, "conversations", rows)).filter(
        isnotnull("quote_depth")
    )

    assert_same_rows(
        linked.select("conv_id", "message_no", "reply_to"),
        [(1, 27, 9), (1, 28, 27), (2, 3, 1)],
    )


def test_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    messages = table(spark, "conversations", THREAD)
    format_conversations(messages.mapInArrow(count_rows, messages.schema)).collect()

    assert rows_read.value == len(THREAD)


def test_preserves_turn_order_in_threads_without_quotes(spark, small_dir):
    turns = sorted(
        read_records(small_dir, "conversations"),
        key=lambda row: (row.conv_id, row.turn),
    )
    expected = [
        (
            conv_id,
            "\n".join(
                f"<|im_start|>{row.role}\n{row.text.strip()}<|im_end|>" for row in rows
            ),
        )
        for conv_id, rows in groupby(turns, lambda row: row.conv_id)
    ]

    assert_same_rows(
        jobs.reply_ordered_chats(spark, small_dir).select("conv_id", "text"), expected
    )

"""Convert threads with quoted replies into conversations with the quotes removed.

Each message's parent is found by matching its quoted passages, by hash, to earlier messages in the thread.
The first reply to a message continues its conversation and each later reply starts a new branch, so every
message belongs to exactly one conversation. No step requires a whole thread to fit in one task.

The input is read and parsed once. Linking uses only ids and hashes; the text is joined back at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from podium.functions.measures import coalesce_zero
from podium.functions.text import fingerprint
from podium.llm import quotes
from podium.operators.ordered_groups import OrderedGroups
from podium.sources.scratch import materialize, release

# Threads are partitioned into blocks of this many consecutive messages.
_BLOCK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a message as ``start``, role, newline, content and ``end``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    unknown_role: str = "user"

    def render(self, role: Column, content: Column) -> Column:
        body = concat_ws("\n", coalesce(role, lit(self.unknown_role)), content)
        # Strip template markers from the body so that a message cannot inject a fake turn.
        for marker in (self.start, self.end):
            body = replace(body, lit(marker), lit(" "))
        return concat(lit(self.start), body, lit(self.end))


def link_replies(messages: DataFrame) -> DataFrame:
    """Deduplicate ``messages`` (conv_id, turn, role, text) and assign each message its parent and branch.

    ``message_no`` is the 1-based position in the thread, ordered by turn with nulls last and ties broken by a hash
    of role and text. Rows with a null conv_id form one thread. ``content`` is the text with quotes removed.
    ``reply_to`` is the number of the most heavily quoted message at the outermost quote level that has a match,
    with ties going to the later one; ``quote_depth`` is that level. With no match, it is the previous message.
    ``branch`` is the number of the conversation's first message and ``step`` is the number of replies since then.
    """
    parsed = materialize(_parse_messages(messages))
    deduplicated = parsed.groupBy("thread", "moment").agg(
        F.min("row_id").alias("row_id")
    )
    ordered = OrderedGroups.of(deduplicated, ["thread"], ["moment"]).linked()
    numbered = materialize(
        ordered.select(
            "row_id", "thread", "moment.turn", col("position").alias("message_no")
        )
    )

    previous_no = nullif(col("message_no") - 1, lit(0))
    replies = numbered.join(
        _resolve_quotes(numbered, parsed), ["thread", "message_no"], "left"
    )
    replies = materialize(
        replies.withColumn("reply_to", coalesce("reply_to", previous_no))
    )
    linked = parsed.select("row_id", "role", "content").join(
        _with_branches(replies), "row_id"
    )
    return linked.select(
        "thread.conv_id",
        "turn",
        "message_no",
        "reply_to",
        "quote_depth",
        "branch",
        "step",
        "role",
        "content",
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = 256,
) -> DataFrame:
    """Render ``link_replies`` conversations in reply order as (conv_id, branch, part, n_messages, messages, text).

    Conversations longer than ``part_messages`` messages are split into multiple parts to bound the row size.
    Messages with no unquoted text are kept, with empty content.
    """
    message = struct("message_no", "turn", "reply_to", "quote_depth", "role", "content")
    rendered = transform(
        "messages", lambda msg: template.render(msg["role"], msg["content"])
    )
    return (
        link_replies(messages)
        .groupBy("conv_id", "branch", floor(col("step") / part_messages).alias("part"))
        .agg(
            count("*").alias("n_messages"),
            sort_array(collect_list(message)).alias("messages"),
        )
        .withColumn("text", array_join(rendered, "\n"))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each row's unquoted ``content`` and its ``passages``, both original (depth 0) and quoted."""
    turn, text = col("turn"), col("text")
    keyed = messages.select(
        # Wrapping a key in a struct makes equality null-safe.
        struct("conv_id").alias("thread"),
        struct(
            turn.isNull().alias("undated"),
            turn,
            fingerprint(["role", "text"]).alias("digest"),
        ).alias("moment"),
        "role",
        quotes.strip_attributions(text).alias("text"),
    )
    passages = concat(
        quotes.passages(col("content"), lit(0)), quotes.extract_quoted_passages(text)
    )
    return (
        keyed.withColumn("content", quotes.strip_quoted_lines(text))
        .withColumns({"passages": passages, "row_id": monotonically_increasing_id()})
        .drop("text")
    )


def _resolve_quotes(numbered: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return (thread, message_no, reply_to, quote_depth) for each message that quotes an earlier one.

    A quoted passage resolves to the latest earlier message containing it unquoted. Matching uses a window, so
    common phrases cause no join fan-out. One shuffle by block covers both the matching and the parent selection.
    """
    message_no = col("message_no")
    depth = col("depth")

    def with_passages(df: DataFrame) -> DataFrame:
        joined = df.join(parsed.select("row_id", "passages"), "row_id")
        return joined.select("thread", _block_index(message_no), message_no, "passages")

    message_passages = with_passages(numbered)
    long_threads = numbered.filter(message_no == _BLOCK).select("thread")
    if not long_threads.isEmpty():
        long_thread_passages = with_passages(
            numbered.join(long_threads, "thread", "left_semi")
        )
        message_passages = message_passages.unionByName(
            _find_writers_before_block(long_thread_passages)
        )

    preceding = (
        Window.partitionBy("hash", "thread", "block")
        .orderBy(message_no)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        message_passages.repartition("thread", "block")
        .select("thread", "block", message_no, inline("passages"))
        .withColumn("reply_to", F.max(when(depth == 0, message_no)).over(preceding))
        .filter((depth > 0) & isnotnull("reply_to"))
        .groupBy("thread", "block", message_no, depth, "reply_to")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("thread", "block", message_no)
        .agg(F.max(struct(-depth, "chars", "reply_to", depth)).alias("best"))
        .select(
            "thread",
            message_no,
            "best.reply_to",
            col("best.depth").alias("quote_depth"),
        )
    )


def _find_writers_before_block(message_passages: DataFrame) -> DataFrame:
    """For each passage quoted in a block, return its latest source in earlier blocks as an extra row of that block."""
    message_no = col("message_no")
    depth = col("depth")
    preceding_blocks = (
        Window.partitionBy("hash", "thread")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    source_passage = struct("hash", lit(0).alias("chars"), lit(0).alias("depth"))
    return (
        message_passages.select("thread", "block", message_no, inline("passages"))
        .groupBy("thread", "hash", "block")
        .agg(
            F.max(when(depth == 0, message_no)).alias("last_writer"),
            bool_or(depth > 0).alias("is_quoted"),
        )
        .withColumn("message_no", F.max("last_writer").over(preceding_blocks))
        .filter(col("is_quoted") & message_no.isNotNull())
        .select("thread", "block", message_no, array(source_passage).alias("passages"))
    )


def _with_branches(replies: DataFrame) -> DataFrame:
    """Add ``branch`` and ``step``. A run of messages that each reply to the previous one is resolved as a unit."""
    message_no = col("message_no")
    join_keys = ["thread", "message_no"]
    first_replies = (
        replies.filter(isnotnull("reply_to"))
        .groupBy("thread", "reply_to")
        .agg(F.min(message_no))
    )
    first_replies = first_replies.toDF("thread", "continues", "message_no")
    block_window = Window.partitionBy("thread", _block_index(message_no)).orderBy(
        message_no
    )
    is_run_start = coalesce(col("continues") != message_no - 1, lit(True)) | (
        message_no % _BLOCK == 0
    )
    run_start = F.max(when(is_run_start, message_no)).over(block_window)
    runs = materialize(
        replies.join(first_replies, join_keys, "left").withColumn("run", run_start)
    )

    parents = runs.select(
        "thread", message_no.alias("continues"), col("run").alias("branch")
    )
    edges = (
        runs.filter(message_no == col("run"))
        .join(parents, ["thread", "continues"])
        .select(
            "thread",
            "run",
            "branch",
            (col("continues") - col("branch") + 1).alias("steps"),
        )
    )
    return runs.join(
        _resolve_branch_roots(edges), ["thread", "run"], "left"
    ).withColumns(
        {
            "branch": coalesce("branch", "run"),
            "step": message_no - col("run") + coalesce_zero("steps"),
        }
    )


def _resolve_branch_roots(edges: DataFrame) -> DataFrame:
    """Resolve each edge (run, branch, steps) to its conversation's root by pointer jumping (path doubling)."""
    edges = materialize(edges)
    while True:
        next_edges = edges.toDF("thread", "branch", "next_branch", "next_steps")
        if edges.join(next_edges, ["thread", "branch"], "left_semi").isEmpty():
            return edges
        extended_edges = edges.join(next_edges, ["thread", "branch"], "left").select(
            "thread",
            "run",
            coalesce("next_branch", "branch").alias("branch"),
            (col("steps") + coalesce_zero("next_steps")).alias("steps"),
        )
        previous_edges = edges
        edges = materialize(extended_edges)
        release(previous_edges)


def _block_index(message_no: Column) -> Column:
    return floor(message_no / _BLOCK).alias("block")

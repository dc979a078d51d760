"""Thread conversations into reply order and strip quoted text.

Email and forum replies quote their parent message with a ``>`` prefix. Training on these quotes
teaches a model to repeat itself. They also identify the parent, which is not always the previous
message. Only DataFrame functions are used, and no step holds a whole conversation in memory. Links
and ordering are computed on keys and hashes, and the text is joined back only at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pacegate.llm.expressions import WHITE_SPACE, let
from pacegate.llm.rows import bitmap_filter
from pacegate.operators.joins import is_small, broadcast_or_salted_lookup
from pacegate.operators.ordered import (
    RunningAggregate,
    with_row_numbers,
    with_running_aggregates,
)
from pacegate.storage.files import temporary_folder
from pacegate.storage.tables import stored

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"
_BEFORE_FENCE_PATTERN = r"\n(?=[ \t]*```)"
# The attribution line that email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?iu)(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió)\s?:\s*$"
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n[ \t\r]*\n"

# All fields of a threaded message, and the subset taken from the rows that carry its text.
_MESSAGE_FIELDS = (
    "position turn role text written reply_to depth quote_level linked".split()
)
_CONTENT_FIELDS = ("role", "text", "quote_level")

# Columns computed as prefix sums over a tree's Euler tour.
_SUM_COLUMNS = ("position", "depth")


def _parse_lines(text: Column) -> Column:
    """Parse lines into (level, text), prepending an empty line. Fenced code is never a quote."""

    def parse_segment(segment: Column, n_fences: Column) -> Column:
        def parse_line(line: Column) -> Column:
            prefix = when(
                n_fences % 2 == 0, regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            level = regexp_count(prefix, lit(">"))
            content = substr(line, length(prefix) + 1)
            return struct(level.alias("level"), content.alias("text"))

        return transform(split(segment, "\n"), parse_line)

    return flatten(
        transform(split(concat(lit("\n"), text), _BEFORE_FENCE_PATTERN), parse_segment)
    )


def _extract_unquoted_text(lines: Column) -> Column:
    """Return the message text without quoted lines or their attribution lines."""

    def is_body_line(line: Column, i: Column) -> Column:
        next_line = get(lines, i + 1)
        line_after_next = get(lines, i + 2)
        quote_follows = (next_line["level"] > 0) | (
            next_line["text"].rlike(r"^\s*$") & (line_after_next["level"] > 0)
        )
        is_attribution = coalesce(quote_follows, lit(False)) & line["text"].rlike(
            _ATTRIBUTION_PATTERN
        )
        return (line["level"] == 0) & ~is_attribution

    return btrim(
        concat_ws("\n", F.filter(lines, is_body_line)["text"]), lit(WHITE_SPACE)
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text`` and add ``quoted``: all parsed lines, or null if none is quoted."""
    text = col("text")

    def build_result(unquoted_text: Column, quoted: Column) -> Column:
        return array(struct(unquoted_text.alias("text"), quoted.alias("quoted")))

    def separate_quotes(lines: Column) -> Column:
        return build_result(
            _extract_unquoted_text(lines), when(array_max(lines["level"]) > 0, lines)
        )

    no_quote_result = build_result(btrim(text, lit(WHITE_SPACE)), lit(None))
    parsed = when(
        text.contains(">"), let(_parse_lines(text), separate_quotes)
    ).otherwise(no_quote_result)
    return messages.select(*messages.drop("text").columns, inline(parsed))


def _conversation_key() -> Column:
    """Return a null-safe conversation join key. Structs compare equal even with a null field."""
    return struct("key.conv_id").alias("conversation")


def _assign_message_keys(turns: DataFrame) -> DataFrame:
    """Return deduplicated messages as (key, role, text), with keys that sort chronologically.

    Text only needs to be compared between rows with the same conversation and turn.
    """
    turn_key = struct("conv_id", col("turn").isNull().alias("unplaced"), "turn")
    messages = turns.select(
        turn_key.alias("key"), "role", coalesce("text", lit("")).alias("text")
    )
    duplicate_keys = stored(messages.groupBy("key").count().filter(col("count") > 1))
    if duplicate_keys.isEmpty():
        return messages

    with_counts = broadcast_or_salted_lookup(
        messages, duplicate_keys, ["key"], fact_count="count"
    )
    is_tied = col("count").isNotNull()
    tied = with_row_numbers(
        with_counts.filter(is_tied).distinct(), messages.columns, "tie"
    )
    ranked = tied.unionByName(with_counts.filter(~is_tied), allowMissingColumns=True)
    unique_key = col("key").withField("tie", col("tie"))
    return stored(ranked.select(unique_key.alias("key"), "role", "text"))


def _hash_passages(texts: DataFrame) -> DataFrame:
    """Return a row with ``hash`` and ``weight`` for each distinct line and sentence in ``text``.

    Sentences still match when a quote is rewrapped, and lines match when only some are quoted.
    Case, punctuation and whitespace are ignored.
    """
    raw_passages = concat(split("text", "\n"), split("text", _SENTENCE_END_PATTERN))
    normalized = transform(
        raw_passages,
        lambda passage: regexp_replace(lower(passage), r"[^\p{L}\p{N}]+", ""),
    )
    passages = texts.withColumn("passage", explode(array_distinct(normalized)))
    return (
        passages.filter(col("passage") != "")
        .withColumns({"hash": xxhash64("passage"), "weight": length("passage")})
        .drop("text", "passage")
    )


def find_quotation_links(messages: DataFrame) -> DataFrame:
    """Return (key, level, original, weight): how much of an earlier message is quoted per level.

    A passage's original is the first message in the conversation that contains it unquoted.
    """
    levels = array_remove(array_distinct("quoted.level"), 0)
    lines_at_level = transform(
        "quoted",
        lambda line: when(line["level"] == col("level"), line["text"]).otherwise(""),
    )
    parsed = _parse_messages(messages.filter(col("text").contains(">")))
    quotes_by_level = parsed.withColumn("level", explode(levels))
    text = concat_ws("\n", lines_at_level).alias("text")
    quoted_passages = stored(
        _hash_passages(
            quotes_by_level.select("key", _conversation_key(), "level", text)
        )
    )

    # If only a few conversations contain quotes, skip hashing the rest.
    if is_small(
        conversations_with_quotes := stored(
            quoted_passages.select("conversation").distinct()
        )
    ):
        join_condition = _conversation_key() == col("conversation")
        messages = messages.join(
            broadcast(conversations_with_quotes), join_condition, "left_semi"
        )
    unquoted_passages = _hash_passages(
        _parse_messages(messages).select("key", _conversation_key(), "text")
    )
    originals = unquoted_passages.groupBy("conversation", "hash").agg(
        F.min("key").alias("original")
    )
    return (
        broadcast_or_salted_lookup(
            quoted_passages, stored(originals), ["conversation", "hash"], "inner"
        )
        .filter(col("original") < col("key"))
        .groupBy("key", "level", "original")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_preorder(tree: DataFrame) -> DataFrame:
    """Return preorder (id, position, depth) for a forest of (id, parent), ordering siblings by id.

    An Euler tour enters and exits every node once. Each step points to its predecessor, and
    pointer jumping computes the prefix sums in a logarithmic number of joins (Tarjan and Vishkin
    1985). No two steps point to the same step, so the joins have no hot key.
    """
    nodes = with_running_aggregates(
        tree, ["parent"], ["id"], sibling=RunningAggregate(F.max, "id", "earlier")
    )
    last_children = tree.groupBy(col("parent").alias("id")).agg(
        F.max("id").alias("last_child")
    )

    def build_step(
        step_id: Column, predecessor_id: Column, position_delta: int, depth_delta: int
    ) -> Column:
        deltas = [
            lit(n).cast("long").alias(name)
            for name, n in zip(_SUM_COLUMNS, (position_delta, depth_delta))
        ]
        return struct(step_id.alias("step"), predecessor_id.alias("before"), *deltas)

    def entry_step_id(node_col: str) -> Column:
        return 2 * col(node_col)

    def exit_step_id(node_col: str) -> Column:
        return 2 * col(node_col) + 1

    entry_predecessor = when(
        col("parent").isNotNull(),
        coalesce(exit_step_id("sibling"), entry_step_id("parent")),
    )
    exit_predecessor = coalesce(exit_step_id("last_child"), entry_step_id("id"))
    node_steps = array(
        build_step(entry_step_id("id"), entry_predecessor, 1, 1),
        build_step(exit_step_id("id"), exit_predecessor, 0, -1),
    )

    with temporary_folder(tree.sparkSession) as folder:
        steps = stored(
            nodes.join(last_children, "id", "left").select(inline(node_steps)), folder
        )
        has_predecessor = col("before").isNotNull()
        while not steps.filter(has_predecessor).isEmpty():
            predecessors = steps.select(
                col("step").alias("before"), struct("*").alias("earlier")
            )
            updated_steps = (
                steps.filter(has_predecessor)
                .join(predecessors, "before")
                .select(
                    "step",
                    "earlier.before",
                    *[
                        (col(name) + col("earlier")[name]).alias(name)
                        for name in _SUM_COLUMNS
                    ],
                )
            )
            steps = stored(updated_steps.union(steps.filter(~has_predecessor)), folder)
        entry_steps = steps.filter(col("step") % 2 == 0)
        zero_based_cols = [(col(name) - 1).alias(name) for name in _SUM_COLUMNS]
        return stored(
            entry_steps.select(shiftright("step", 1).alias("id"), *zero_based_cols)
        )


def _build_reply_trees(messages: DataFrame) -> DataFrame:
    """Return (key, id, root, parent, linked), with ids assigned in chronological order."""
    ids = with_row_numbers(messages.select("key"), ["key"], "id")
    best_original = F.max(struct(-col("level"), "weight", "original"))["original"]
    reply_links = stored(
        find_quotation_links(messages)
        .groupBy("key")
        .agg(best_original.alias("original"))
    )
    parent_ids = broadcast_or_salted_lookup(
        reply_links, ids.toDF("original", "answered"), ["original"], "inner"
    )

    nodes = ids.select("key", "id", _conversation_key())
    roots = nodes.groupBy("conversation").agg(
        F.min("id").alias("root"), count("*").alias("n")
    )
    nodes_with_root = broadcast_or_salted_lookup(
        nodes, stored(roots), ["conversation"], "inner", fact_count="n"
    )
    previous_id = when(col("id") > col("root"), col("id") - 1)
    return broadcast_or_salted_lookup(
        nodes_with_root, stored(parent_ids.select("key", "answered")), ["key"]
    ).select(
        "key",
        "id",
        "root",
        coalesce("answered", previous_id).alias("parent"),
        col("answered").isNotNull().alias("linked"),
    )


def _compute_thread_positions(messages: DataFrame) -> DataFrame:
    """Return the thread position, depth and parent for each message key."""
    tree = stored(_build_reply_trees(messages))

    # Only branching threads need a traversal; in linear threads, reply order is chronological.
    branching_roots = stored(
        tree.filter(col("parent") != col("id") - 1).select("root").distinct()
    )
    preorder = compute_preorder(
        stored(
            broadcast_or_salted_lookup(tree, branching_roots, ["root"], "inner").select(
                "id", "parent"
            )
        )
    )

    chronological_index = col("id") - col("root")
    return tree.join(preorder, "id", "left").select(
        "key",
        coalesce("position", chronological_index).alias("position"),
        "key.turn",
        chronological_index.alias("written"),
        (col("parent") - col("root")).alias("reply_to"),
        coalesce("depth", chronological_index).alias("depth"),
        "linked",
    )


def _strip_quotes(messages: DataFrame) -> DataFrame:
    """Remove quotes from ``text`` and add the maximum quote depth as ``quote_level``."""
    max_level = zeroifnull(array_max("quoted.level"))
    return _parse_messages(messages).withColumn("quote_level", max_level).drop("quoted")


def thread_messages(turns: DataFrame) -> DataFrame:
    """Thread (conv_id, turn, role, text) rows into reply order and strip quoted text.

    A message's parent is the original it quotes at the outermost level, with ties broken by amount
    quoted, then by recency. If no quote matches, the parent is the previous message. Each message
    is followed by its replies, oldest first. Returns conv_id, the zero-based ``position``, turn,
    role, the unquoted ``text``, the zero-based chronological index of the message (``written``)
    and of its parent (``reply_to``), its ``depth`` below the root, its maximum ``quote_level``,
    and whether it is ``linked`` to its parent by a quote.

    Null text is treated as empty, null roles are preserved, and rows with a null conv_id form one
    conversation. Null turns sort last, ties are ordered by role and text, and duplicate rows are
    dropped. Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    messages = _assign_message_keys(turns)
    threaded = _strip_quotes(messages).join(
        _compute_thread_positions(messages).hint("merge"), "key"
    )
    return threaded.select("key.conv_id", *_MESSAGE_FIELDS)


def _with_parts(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Add conv_id and ``part``, shuffling message text only for multi-part conversations."""
    with_conv_id = messages.withColumn("conv_id", col("key.conv_id"))
    later_parts = positions.filter(col("part") > 0)
    multi_part = bitmap_filter(with_conv_id, later_parts, "conv_id").join(
        later_parts.select("key", "part").hint("merge"), "key", "left"
    )
    single_part = bitmap_filter(with_conv_id, later_parts, "conv_id", "left_anti")
    return multi_part.unionByName(single_part, allowMissingColumns=True).fillna(
        {"part": 0}
    )


def build_transcripts(
    turns: DataFrame, max_messages: int = 200, template: str = "<|%s|>\n%s\n"
) -> DataFrame:
    """Return conv_id, ``part``, ``messages`` and a ``text`` formatted from each role and content.

    Messages, ordering and edge-case handling match ``thread_messages``. Conversations longer than
    ``max_messages`` are split into multiple parts. Messages with no unquoted text are included in
    ``messages`` but omitted from ``text``, and a null role is rendered as ``unknown``.
    """
    messages = _assign_message_keys(turns)
    part = floor(col("position") / max_messages).alias("part")
    positions = stored(
        _compute_thread_positions(messages).select("*", "key.conv_id", part)
    )
    texts = _strip_quotes(_with_parts(messages, positions))

    def collect_sorted_by_key(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("key", *fields))))

    def build_message(content: Column, metadata: Column) -> Column:
        return struct(
            *[
                (content if name in _CONTENT_FIELDS else metadata)[name].alias(name)
                for name in _MESSAGE_FIELDS
            ]
        )

    # Zip texts with their positions within each part, so one shuffle both joins and groups them.
    zipped = zip_with(
        collect_sorted_by_key(col("position").isNull(), *_CONTENT_FIELDS),
        collect_sorted_by_key(col("position").isNotNull(), *_MESSAGE_FIELDS),
        build_message,
    )
    formatted = transform(
        F.filter("messages", lambda m: m["text"] != ""),
        lambda m: format_string(
            template, coalesce(m["role"], lit("unknown")), m["text"]
        ),
    )
    return (
        texts.unionByName(positions, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(sort_array(zipped).alias("messages"))
        .withColumn("text", concat_ws("", formatted))
    )

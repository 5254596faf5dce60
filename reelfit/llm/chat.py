"""Split conversations into training windows that fit a token budget without truncating turns.

Window spans are chosen from prefix sums of per-turn token counts. Every window starts with the
conversation's system turn and repeats a few preceding turns as history. The loss mask covers each
assistant turn only in the window where it is new, never where it is repeated as history.

Long conversations are partitioned into blocks. Each block computes a candidate span for each of its
turns. The actual windows are selected by following those spans from the first turn, using pointer
jumping across blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.chat_template import (
    ASSISTANT,
    BEGIN,
    ROLES_WITH_MARKERS,
    SYSTEM,
    escape,
    parse_turns,
    render_turn,
    unescape,
)
from reelfit.llm.corpus import stored, text_or_empty
from reelfit.llm.expressions import partition_point, let, prefix_sums
from reelfit.llm.merge_counts import MergeTable
from reelfit.operators.lookup import Lookup, join_lookups, shuffle_join_lookups
from reelfit.operators.ordering import add_row_numbers

# A tokenizer's vocabulary, or a function returning an upper bound on a text's token count.
TokenCounter = MergeTable | Callable[[Column], Column]

_MARKERS_PER_TURN = 2


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the history it repeats from earlier turns.

    Conversations are partitioned into blocks of at least ``block_turns`` turns, each processed by
    its own task, so conversation length is unbounded. The block size affects only how the work is
    distributed, not the resulting windows.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    block_turns: int = 1024

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.history_turns, self.history_tokens) < 0:
            raise ValueError("a budget cannot be negative")

    @property
    def most_turns(self) -> int:
        """Upper bound on the number of new turns in a window."""
        return self.max_tokens // _MARKERS_PER_TURN + 2

    @property
    def block_size(self) -> int:
        """Turns per block, sized so a window and its history never go past an adjacent block."""
        return max(self.block_turns, self.most_turns, self.history_turns)


def format_conversations(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    counter: TokenCounter = F.octet_length,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    The output has ``conv_id``, ``first_turn`` (the number of turns before the window's new turns),
    ``n_turns``, ``n_repeated`` (leading turns already in an earlier window), ``n_tokens``,
    ``over_budget``, ``text``, and ``loss_spans`` (zero-based ``start`` and ``length`` within the
    text, in code points).

    With a ``MergeTable``, ``n_tokens`` is an upper bound on the tokenizer's count for the window
    text. The actual count is one lower wherever the brackets of two markers merge. With a function,
    each marker counts as one token; the default of one token per byte is safe for any byte-level
    tokenizer whose vocabulary includes the markers.

    A turn that cannot fit gets its own window, flagged ``over_budget``. A null role or text is
    treated as empty, a null ``turn`` sorts last, and rows with a null ``conv_id`` form one
    conversation. Rows with the same ``turn`` are all kept, ordered by role and text. A system turn
    is carried into every window only if it is the first turn. Other columns are ignored, and empty
    input produces no windows.
    """
    begin_tokens = len(BEGIN) if isinstance(counter, MergeTable) else 1
    available_tokens = (
        budget.max_tokens - begin_tokens - F.coalesce("system.tokens", F.lit(0))
    )
    blocks_df = _build_turn_blocks(_add_turn_positions(turns_df, counter), budget)
    blocks_df = stored(
        blocks_df.withColumn(
            "spans", _candidate_window_spans(F.col("turns"), available_tokens, budget)
        )
    )
    with_entry_df = join_lookups(blocks_df, _entries(blocks_df, budget)).fillna(
        0, "entry"
    )
    # A block's first window starts at its entry position, and each later one where the previous ends.
    is_next_span_sql = (
        "span.position = coalesce(try_element_at(so_far, -1).next, entry)"
    )
    select_spans_sql = (
        f"(so_far, span) -> IF({is_next_span_sql}, array_append(so_far, span), so_far)"
    )
    spans_df = with_entry_df.selectExpr(
        "*", f"inline(aggregate(spans, slice(spans, 1, 0), {select_spans_sql}))"
    )
    span_turns = F.slice(
        "turns", F.col("first") + 1, F.col("last") - F.col("first") + 1
    )
    windows_df = spans_df.select(
        "block.conv_id",
        F.col("position").alias("first_turn"),
        F.concat(
            F.array_compact(F.array("system")),
            F.filter(span_turns, lambda turn: ~turn["is_system"])["content"],
        ).alias("shown"),
    )
    n_tokens = F.expr(f"aggregate(shown.tokens, {begin_tokens}L, (a, b) -> a + b)")
    rendered_turns = F.expr(
        "transform(shown, turn -> turn.opener || turn.body || turn.closer)"
    )
    return windows_df.select(
        "conv_id",
        "first_turn",
        F.size("shown").alias("n_turns"),
        F.expr("size(filter(shown, turn -> turn.position < first_turn))").alias(
            "n_repeated"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
        F.concat(F.lit(BEGIN), F.array_join(rendered_turns, "")).alias("text"),
        _loss_spans(F.col("shown"), rendered_turns).alias("loss_spans"),
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its formatted windows and checksum the training content.

    ``turns_sha256`` hashes the role, a line feed, the text and another line feed for each of the
    ``n_turns`` turns. ``loss_sha256`` hashes the ``loss_chars`` unescaped code points under the
    loss mask, and ``formatted_chars`` is the total number of code points in all windows. Each
    conversation must fit in a single task to be hashed. Windows with a null ``conv_id`` form one
    conversation, and empty input produces no rows.
    """
    new_turns = F.slice(parse_turns(F.col("text")), F.col("n_repeated") + 1, "n_turns")
    lines = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span["start"] + 1, span["length"])),
    )
    parsed_window = F.struct(
        "first_turn", lines.alias("lines"), F.array_join(targets, "").alias("loss")
    )
    conversations_df = windows_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_window)).alias("windows"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    all_lines = F.flatten("windows.lines")
    loss_text = F.array_join("windows.loss", "")
    return conversations_df.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _add_turn_positions(turns_df: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return each turn's ``position``, rendered ``content`` and conversation ``system`` turn."""
    normalized_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty(),
        # Only breaks ties between identical rows, so that duplicates also spread across tasks.
        F.spark_partition_id().alias("source"),
    )
    sort_keys = ["conversation", F.asc_nulls_last("turn"), "role", "text", "source"]
    numbered_df = _with_token_counts(add_row_numbers(normalized_df, sort_keys), counter)

    def build_content(position: Column) -> Column:
        rendered = render_turn(F.col("role"), F.col("text"))
        with_target_flag = rendered.withField("is_target", F.col("role") == ASSISTANT)
        return with_target_flag.withField("tokens", F.col("tokens")).withField(
            "position", position
        )

    system_content = F.when(
        F.col("role") == SYSTEM, build_content(F.lit(0).cast("long"))
    )
    first_turns_df = numbered_df.groupBy("conversation").agg(
        F.min("row_no").alias("first_row_no"),
        F.min_by(system_content, "row_no").alias("system"),
    )
    position = F.col("row_no") - F.col("first_row_no")
    return shuffle_join_lookups(
        numbered_df, Lookup(first_turns_df, "conversation")
    ).select(
        "conversation.conv_id",
        position.alias("position"),
        build_content(position).alias("content"),
        "system",
    )


def _with_token_counts(numbered_df: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add a ``tokens`` column with the token count of each rendered turn."""
    role, text = F.col("role"), F.col("text")
    if isinstance(counter, MergeTable):
        parts = (render_turn(role, text)[part] for part in ("opener", "body", "closer"))
        counts_df = counter.count(numbered_df, "row_no", F.concat(*parts))
        return join_lookups(numbered_df, Lookup.stored(counts_df, "row_no"))
    role_tokens, text_tokens = (
        F.greatest(counter(escape(part)), F.lit(0)) for part in (role, text)
    )
    custom_role_tokens = F.when(role.isin(*ROLES_WITH_MARKERS), 0).otherwise(
        role_tokens + 1
    )
    return numbered_df.withColumn(
        "tokens", (text_tokens + custom_role_tokens + _MARKERS_PER_TURN).cast("long")
    )


def _build_turn_blocks(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group ``turns`` by ``block``, with token prefix sums and the overlap its windows may need.

    The system turn is excluded from the sums because every window already reserves tokens for it.
    """
    position = F.col("position")
    overlap_bounds = (
        F.greatest(position - budget.most_turns, F.lit(0)),
        position + budget.history_turns,
    )
    block_numbers = F.sequence(
        *(F.floor(bound / budget.block_size) for bound in overlap_bounds)
    )
    block_turns_df = turns_df.select(
        "conv_id",
        F.explode(block_numbers).alias("block_no"),
        "position",
        "content",
        ((position == 0) & F.col("system").isNotNull()).alias("is_system"),
        F.when(position % budget.block_size == 0, F.col("system")).alias("system"),
    )
    tokens = F.when(F.col("is_system"), 0).otherwise(F.col("content.tokens"))
    running_total = F.sum(tokens).over(
        Window.partitionBy("conv_id", "block_no").orderBy("position")
    )
    prefix_sums_df = block_turns_df.withColumn("through", running_total).withColumn(
        "before", F.col("through") - tokens
    )
    turn = F.struct("position", "before", "through", "is_system", "content")
    blocks_df = prefix_sums_df.groupBy("conv_id", "block_no").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.max("system").alias("system"),
    )
    return blocks_df.selectExpr("struct(conv_id, block_no) AS block", "turns", "system")


def _candidate_window_spans(
    turns: Column, available_tokens: Column, budget: WindowBudget
) -> Column:
    """Compute the window whose new turns would start at each non-overlap ``position`` of a block.

    Each span holds its ``first`` and ``last`` index into ``turns`` and the start position of the
    ``next`` window.
    """
    max_block_turns = budget.history_turns + budget.block_size + budget.most_turns

    def compute_span(start: Column) -> Column:
        def fits_budget(first: Column) -> Column:
            tokens_before = turns[first]["before"]
            history_tokens = turns[start]["before"] - tokens_before
            return (history_tokens <= budget.history_tokens) & (
                turns[start]["through"] - tokens_before <= available_tokens
            )

        def extend_span(first: Column) -> Column:
            limit = turns[first]["before"] + available_tokens
            n_within_limit = partition_point(
                turns, max_block_turns, lambda turn: turn["through"] <= limit
            )
            min_last = F.least(
                start + turns[start]["is_system"].cast("int"), F.size(turns) - 1
            )
            return let(
                F.greatest(n_within_limit - 1, min_last),
                lambda last: build_span_struct(first, last),
            )

        def build_span_struct(first: Column, last: Column) -> Column:
            position = turns[start]["position"]
            next_position = turns[last]["position"] + 1
            fields = {
                "position": position,
                "first": first,
                "last": last,
                "next": next_position,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        history_starts = F.sequence(
            F.greatest(start - budget.history_turns, F.lit(0)), start
        )
        return let(
            F.coalesce(F.array_min(F.filter(history_starts, fits_budget)), start),
            extend_span,
        )

    def is_in_block(i: Column) -> Column:
        return F.floor(turns[i]["position"] / budget.block_size) == F.col(
            "block.block_no"
        )

    return F.transform(
        F.filter(F.sequence(F.lit(0), F.size(turns) - 1), is_in_block), compute_span
    )


def _entries(blocks_df: DataFrame, budget: WindowBudget) -> Lookup:
    """Find the ``entry`` (first window start) of each ``block`` after a conversation's first.

    Uses pointer jumping. A jump maps a candidate entry to the entry it implies in the next block.
    Each iteration follows the jumps from the entries found so far, then doubles the jump length.
    """
    block_size = budget.block_size
    advance_sql = f"transform(ends, p -> coalesce(get(ends, int(p - block.block_no * {block_size})), p))"
    exits_sql = f"aggregate(sequence(1, {block_size.bit_length()}), spans.next, (ends, unused) -> {advance_sql})"
    jumps_df = stored(
        blocks_df.filter(
            f"element_at(turns.position, -1) >= (block.block_no + 1) * {block_size}"
        )
        .selectExpr(
            "block.*",
            f"posexplode(slice({exits_sql}, 1, {budget.most_turns})) AS (i, exit)",
        )
        .selectExpr(
            "struct(conv_id) AS conversation",
            f"block_no * {block_size} + i AS entry",
            "exit",
        )
    )
    entries_df = jumps_df.filter("entry = 0").selectExpr(
        "conversation", "exit AS entry"
    )
    while not jumps_df.isEmpty():
        new_entries_df = entries_df.join(jumps_df, entries_df.columns).select(
            "conversation", "exit"
        )
        next_jumps_df = jumps_df.toDF("conversation", "exit", "later_exit")
        doubled_jumps_df = jumps_df.join(next_jumps_df, ["conversation", "exit"]).drop(
            "exit"
        )
        entries_df = stored(entries_df.union(new_entries_df))
        jumps_df = stored(doubled_jumps_df.toDF(*jumps_df.columns))
    block_key_sql = (
        f"struct(conversation.conv_id, entry DIV {block_size} AS block_no) AS block"
    )
    return Lookup(entries_df.selectExpr(block_key_sql, "entry"), "block")


def _loss_spans(window_turns: Column, rendered_turns: Column) -> Column:
    """Return the offset and length of each new assistant turn's body in the window text."""

    def compute_loss_span(turn: Column, end_offset: Column) -> Column:
        length = F.length(turn["body"])
        start = len(BEGIN) + end_offset - F.length(turn["closer"]) - length
        is_new_target = turn["is_target"] & (turn["position"] >= F.col("first_turn"))
        return F.when(
            is_new_target, F.struct(start.alias("start"), length.alias("length"))
        )

    end_offsets = prefix_sums(F.transform(rendered_turns, lambda turn: F.length(turn)))
    return F.array_compact(F.zip_with(window_turns, end_offsets, compute_loss_span))

"""Format conversations for training with a loss mask, and parse them back. Uses only built-in Spark functions.

Consecutive turns with the same role are merged into one block and delimited by a separator::

    <|im_start|>user
    Hello.<|im_sep|>Are you there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Turn text is escaped by adding a backslash wherever ``<`` is followed by zero or more backslashes and ``|``.
This prevents marker injection, is reversible, and leaves all other text unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from feltmill.functions.sql import add_columns, literal, literals, named, over, struct
from feltmill.operators.joins import lookup_join
from feltmill.sources.scratch import materialize, materialize_with_count

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_SPANS_TYPE = "array<struct<start: int, length: int>>"
_MAX_TURN = 2**63 - 1
_IS_WHOLE = "(continued IS NULL AND continues IS NULL)"


def format_chats(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 256,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, segment, is_whole, text, loss_spans).

    A segment covers ``segment_turns`` turn numbers, or that many rows if numbers are duplicated or missing,
    so no task has to hold a very long conversation. Concatenating the texts in ``segment`` order gives the
    formatted conversation regardless of where it was split. ``is_whole`` marks single-segment conversations.
    ``loss_spans`` locates the texts of ``loss_roles``, excluding markers, as zero-based code point ranges
    within the segment.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null conv_id form one conversation. Other
    columns are ignored, and empty input produces no segments.
    """
    normalized = turns.selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {_MAX_TURN}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    segment_expr = f"struct(turn DIV {segment_turns} AS stretch, part)"
    by_segment = add_columns(
        _split_oversized_segments(normalized, segment_turns),
        key=f"struct(conv_id, {segment_expr} AS segment)",
    ).groupBy("key")
    segments = by_segment.agg(
        *named(turns="sort_array(collect_list(struct(turn, role, text)))")
    )

    # Only the roles are needed to detect whether a block continues across a segment boundary.
    segment_window = over(["key.conv_id"], ["key.segment"])
    boundaries = (
        by_segment.agg(
            *named(
                first="min(struct(turn, role)).role",
                last="max(struct(turn, role)).role",
            )
        )
        .selectExpr(
            "key",
            f"first = lag(last) {segment_window} AS continued",
            f"last = lead(first) {segment_window} AS continues",
        )
        .filter(f"NOT {_IS_WHOLE}")
    )
    merged = add_columns(
        segments.join(boundaries, "key", "left"),
        blocks=_merge_consecutive_turns("turns"),
    )
    return add_columns(merged, parts=_render_parts(loss_roles)).selectExpr(
        "key.*",
        f"{_IS_WHOLE} AS is_whole",
        "array_join(parts.text, '') AS text",
        f"{_compute_loss_spans('parts')} AS loss_spans",
    )


def concat_segments(segments: DataFrame, **text_columns: Column) -> DataFrame:
    """Concatenate each named text column across segments, returning one row per ``conv_id``.

    Only multi-segment conversations are shuffled. Each of them must fit in a single task's memory.
    """
    parts = segments.select(
        "conv_id",
        "segment",
        "is_whole",
        *(column.alias(name) for name, column in text_columns.items()),
    )
    multi_segment = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *named(
                parts=f"sort_array(collect_list({struct('segment', *text_columns)}))"
            )
        )
    )
    concatenated = multi_segment.selectExpr(
        "conv_id", *(f"array_join(parts.{name}, '') AS {name}" for name in text_columns)
    )
    return parts.filter("is_whole").select(concatenated.columns).union(concatenated)


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning checksums per ``conv_id`` to validate against the source.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the text selected by the loss mask. ``formatted_chars`` is the length including markers.
    """
    conversations = concat_segments(
        format_chats(turns), text=col("text"), loss=loss_text()
    )
    serialized_turns = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return conversations.withColumn("turns", parse_turns()).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialized_turns}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )


def loss_text(text: str = "text", spans: str = "loss_spans") -> Column:
    """Extract, unescape and concatenate the texts selected by a segment's loss mask, with no separator."""
    unescaped = _unescape_markers(f"substring({text}, span.start + 1, span.length)")
    return expr(f"array_join(transform({spans}, span -> {unescaped}), '')")


def parse_turns(text: str = "text") -> Column:
    """Parse a complete formatted conversation back into its (role, text) turns."""
    blocks = f"filter(split({text}, {_quote_regex(END)}), block -> block <> '')"
    role = f"url_decode(substring(substring_index(block, '\\n', 1), {len(START) + 1}))"
    bodies = (
        f"split(substring(block, instr(block, '\\n') + 1), {_quote_regex(SEPARATOR)})"
    )
    turn = f"struct({role} AS role, {_unescape_markers('body')} AS text)"
    return expr(
        f"flatten(transform({blocks}, block -> transform({bodies}, body -> {turn})))"
    )


def _split_oversized_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``part`` column that subdivides oversized turn number ranges. It is 0 for all other ranges.

    Rows in oversized ranges are globally sorted and numbered. Duplicate rows are batched so that they too
    can be distributed across tasks. The sort is a total order and the result is materialized, so a retried
    task splits at the same rows.
    """
    keyed = add_columns(turns, stretch=f"struct(conv_id, turn DIV {segment_turns})")
    oversized, num_oversized = materialize_with_count(
        keyed.groupBy("stretch").count().filter(f"count > {2 * segment_turns}")
    )
    if not num_oversized:
        return add_columns(turns, part="0L")
    with_counts = lookup_join(keyed, oversized, ["stretch"], size=num_oversized)
    split_turns = (
        with_counts.filter("count IS NOT NULL")
        .groupBy(turns.columns)
        .count()
        .selectExpr(
            *turns.columns,
            f"explode(sequence(count, 1, -{segment_turns})) AS remaining",
        )
        .orderBy(*turns.columns, "remaining")
        .selectExpr("*", f"explode(sequence(1, least(remaining, {segment_turns})))")
        .selectExpr(
            *turns.columns, f"monotonically_increasing_id() DIV {segment_turns} AS part"
        )
    )
    return (
        with_counts.filter("count IS NULL")
        .selectExpr(*turns.columns, "0L AS part")
        .union(materialize(split_turns))
    )


def _merge_consecutive_turns(turns: str) -> str:
    """Build SQL that merges consecutive same-role turns of a sorted array into (role, texts) blocks."""
    return f"""aggregate(
        {turns},
        CAST(array() AS array<struct<role: string, texts: array<string>>>),
        (blocks, turn) -> if(
            try_element_at(blocks, -1).role = turn.role,
            array_append(
                slice(blocks, 1, size(blocks) - 1),
                struct(turn.role AS role, array_append(element_at(blocks, -1).texts, turn.text) AS texts)),
            array_append(blocks, struct(turn.role AS role, array(turn.text) AS texts))))"""


def _render_parts(loss_roles: Sequence[str]) -> str:
    """Build SQL that renders blocks as (text, loss) parts, with a marker before each text and after each block."""
    header = f"concat({literal(START)}, url_encode(block.role), '\\n')"
    is_block_start = "t = 0 AND NOT (b = 0 AND continued IS TRUE)"
    is_block_end = (
        "t = size(block.texts) - 1 AND NOT (b = size(blocks) - 1 AND continues IS TRUE)"
    )
    has_loss = f"array_contains(CAST(array({literals(loss_roles)}) AS array<string>), block.role)"
    return f"""flatten(transform(blocks, (block, b) -> flatten(transform(block.texts, (body, t) -> array(
        struct(if({is_block_start}, {header}, {literal(SEPARATOR)}) AS text, false AS loss),
        struct({_escape_markers("body")} AS text, {has_loss} AS loss),
        struct(if({is_block_end}, {literal(END)}, '') AS text, false AS loss))))))"""


def _compute_loss_spans(parts: str) -> str:
    return f"""aggregate(
        transform({parts}, part -> struct(length(part.text) AS length, part.loss AS loss)),
        struct(0 AS at, CAST(array() AS {_SPANS_TYPE}) AS spans),
        (done, part) -> struct(
            done.at + part.length AS at,
            if(part.loss,
                array_append(done.spans, struct(done.at AS start, part.length AS length)),
                done.spans) AS spans),
        done -> done.spans)"""


def _escape_markers(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*+\|)', r'<\\$1')"


def _unescape_markers(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*+\|)', r'<$1')"


def _quote_regex(marker: str) -> str:
    return literal(rf"\Q{marker}\E")

"""Format conversations as training text with a loss mask, and parse them back into turns.

Each turn is ``### role: text</turn>`` followed by a newline. Within roles and message text,
backslashes are doubled and a backslash is inserted before the last character of each control token.
Control tokens therefore appear only where the template emits them, and unescaping is lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.expressions import let, or_empty

OPENING, AFTER_ROLE, CLOSING = "### ", ": ", "</turn>"
_TURN_END = CLOSING + "\n"


def format_paths(
    paths: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format each path as one row with tree_id, branch, leaf_id, path_score, text and loss_spans.

    ``paths`` is the output of :func:`~meterlake.llm.reply_trees.select_best_paths`. Loss spans give
    the zero-based ``start`` and ``length``, in code points, of each message from ``trained_roles``.
    A null role or text is treated as empty. Each conversation must fit in a single row.
    """
    role = escape_control_tokens(or_empty("role"), (OPENING, AFTER_ROLE, CLOSING))
    body = escape_control_tokens(or_empty("text"), (OPENING, CLOSING))
    path_cols = ["tree_id", "branch", "leaf_id", "path_score"]
    turns = paths.select(
        *path_cols,
        "depth",
        F.concat(F.lit(OPENING), role, F.lit(AFTER_ROLE), body, F.lit(_TURN_END)).alias(
            "turn"
        ),
        F.when(F.col("role").isin(*trained_roles), F.length(body)).alias("length"),
    )
    end = F.sum(F.length("turn")).over(
        Window.partitionBy("tree_id", "branch").orderBy("depth")
    )
    start = (end - len(_TURN_END) - F.col("length")).cast("int")
    span = F.when(F.isnotnull("length"), F.struct(start.alias("start"), "length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "turn", "span")))
    return (
        turns.withColumn("span", span)
        .groupBy(*path_cols)
        .agg(sorted_turns.alias("turns"))
        .select(
            *path_cols,
            F.concat_ws("", "turns.turn").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def escape_control_tokens(text: Column, control_tokens: Sequence[str]) -> Column:
    """Escape backslashes and ``control_tokens`` so that no token appears verbatim in the text."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for token in control_tokens:
        text = F.replace(text, F.lit(token), F.lit(f"{token[:-1]}\\{token[-1]}"))
    return text


def unescape_control_tokens(text: Column) -> Column:
    """Reverse the escaping applied by :func:`escape_control_tokens`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def to_struct(parts: Column) -> Column:
        return F.struct(
            unescape_control_tokens(parts[0]).alias("role"),
            unescape_control_tokens(parts[1]).alias("text"),
        )

    def parse_turn(turn: Column) -> Column:
        return let(
            F.split(F.substr(turn, F.lit(len(OPENING) + 1)), AFTER_ROLE, 2), to_struct
        )

    return F.transform(F.array_remove(F.split(text, _TURN_END), ""), parse_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substr(
                utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return unescape_control_tokens(
                F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), span_bytes), "UTF-32")
            )

        return F.transform(loss_spans, extract_span)

    # UTF-32 allows constant-time indexing. UTF-8 would need a scan from the start for every span.
    return let(F.encode(text, "UTF-32"), extract_spans)

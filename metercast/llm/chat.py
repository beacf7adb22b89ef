"""Format conversations as training text, with a loss mask and attachment placeholders.

Each turn consists of ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and a newline. Attachments
appear in the content as ``<|image_1|>``, ``<|audio_2|>`` and so on. All control tokens start with ``<|``, so
inserting a backslash between those two characters in the input text prevents control token injection.

This module uses only DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from metercast.functions.arrays import generate_array
from metercast.functions.numbers import null_to_zero
from metercast.operators.skew import skew_aware_join, with_distributed_row_number
from metercast.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_BREAK = "<|break|>"
PART_SCHEMA = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURNS_PER_CHUNK = 1024

_CHUNK_KEYS = ["conversation", "piece"]
_SECTION_KEYS = [*_CHUNK_KEYS, "section"]
_TURN_ORDER = ["turn", "role", "visited"]


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` followed by zero or more backslashes and ``|``. Null is treated as empty."""
    return regexp_replace(coalesce(text, lit("")), r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


@dataclass(frozen=True)
class PartVisitor:
    """Computes how many tokens the model expands a placeholder to, for each kind of attachment.

    Override a method to support another model. A null or non-positive size counts as one unit.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def image(self, part: Column) -> Column:
        """Count image tokens, one per square patch."""
        return self._units(part["width"] / self.patch_pixels) * self._units(
            part["height"] / self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        """Count audio tokens at a fixed rate per second."""
        return self._units(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        """Count document tokens at a fixed rate per page."""
        return self._units(part["pages"]) * self.tokens_per_page

    @staticmethod
    def _units(amount: Column) -> Column:
        return greatest(ceil(amount), lit(1))

    def visit(self, part: Column) -> Column:
        """Normalize a part to ``(text, kind, uri, tokens)``. Text sets only the first field, attachments only the rest.

        A null kind is treated as text, and an unknown kind as a document attachment.
        """

        def to_struct(
            text: Column | None,
            kind: str | None,
            uri: Column | None,
            tokens: Column | None,
        ) -> Column:
            fields = struct(*map(lit, (text, kind, uri, tokens)))
            return fields.cast(
                "struct<text: string, kind: string, uri: string, tokens: long>"
            )

        return (
            when(
                part["kind"].isNull() | (part["kind"] == "text"),
                to_struct(part["text"], None, None, None),
            )
            .when(
                part["kind"] == "image",
                to_struct(None, "image", part["uri"], self.image(part)),
            )
            .when(
                part["kind"] == "audio",
                to_struct(None, "audio", part["uri"], self.audio(part)),
            )
            .otherwise(to_struct(None, "document", part["uri"], self.document(part)))
        )


def to_text_messages(df: DataFrame) -> DataFrame:
    """Convert rows ``(conv_id, turn, role, text)`` to messages with one text part each."""
    part = struct(lit("text"), "text", *[lit(None)] * 5).cast(PART_SCHEMA)
    return df.select("conv_id", "turn", "role", array(part).alias("parts"))


def chunk_index(turns_per_piece: int) -> Column:
    """Return a message's chunk index within its conversation, based on ``turn``. Null turns form the last chunk."""
    return coalesce(floor(col("turn") / turns_per_piece), lit(2**63 - 1))


def _assign_sections(messages: DataFrame, max_turns: int) -> DataFrame:
    """Add each message's ``section`` and ``attached_earlier``, the number of attachments in all preceding sections."""
    count_exprs = [
        count("*").alias("turns"),
        F.sum(size("attached_at")).alias("attached"),
    ]
    messages = messages.withColumn("section", lit(0).cast("long"))
    sections = messages.groupBy(*_SECTION_KEYS).agg(*count_exprs)
    sections = materialize(
        sections.filter((col("turns") > max_turns) | (col("attached") > 0))
    )

    oversized_chunks = sections.filter(col("turns") > max_turns).select(*_CHUNK_KEYS)
    if not oversized_chunks.isEmpty():
        oversized_df, regular_df = (
            skew_aware_join(messages, oversized_chunks, _CHUNK_KEYS, _TURN_ORDER, how)
            for how in ("left_semi", "left_anti")
        )
        ranked_df = with_distributed_row_number(
            oversized_df, _CHUNK_KEYS, _TURN_ORDER, "rank"
        )
        split_df = ranked_df.withColumn(
            "section", floor((col("rank") - 1) / max_turns)
        ).drop("rank")
        messages = regular_df.unionByName(split_df)
        sections = sections.filter(col("turns") <= max_turns).union(
            split_df.groupBy(*_SECTION_KEYS).agg(*count_exprs)
        )

    # This window only processes one small row per section with attachments.
    running_total = F.sum("attached").over(
        Window.partitionBy("conversation").orderBy("piece", "section")
    )
    offsets = sections.select(
        *_SECTION_KEYS, (running_total - col("attached")).alias("attached_earlier")
    )
    return skew_aware_join(
        messages, offsets.filter(col("attached_earlier") > 0), _SECTION_KEYS, how="left"
    )


def _render_content() -> Column:
    """Render the parts as one string. Adjacent texts are escaped together to catch control tokens split across parts."""
    bounds = concat(array(lit(-1)), col("attached_at"), array(size("visited")))

    def render_segment(i: Column) -> Column:
        texts = F.slice("visited.text", bounds[i] + 2, bounds[i + 1] - bounds[i] - 1)
        return concat_ws(
            "", escape(array_join(texts, "")), get("attachments.placeholder", i)
        )

    return array_join(generate_array(size("attached_at") + 1, render_segment), "")


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format messages ``(conv_id, turn, role, parts)``, where ``parts`` is an array of ``PART_SCHEMA``.

    Returns rows ``(conv_id, piece, section, text, loss_spans, attachments, attachment_tokens)``. Each chunk (``piece``)
    covers ``turns_per_piece`` turn numbers. If duplicate or null turns give it more messages than that, it is split
    into sections of that size. A typical conversation is therefore one row, and a very long one is never collected in
    a single task. Concatenating its rows in order gives the same text for any chunk size. ``loss_spans`` holds the
    ``(start, end)`` UTF-8 byte offsets of content from ``loss_roles``. ``attachments`` lists
    ``(placeholder, kind, uri, tokens)`` in placeholder order, numbered from 1 across the conversation.

    Messages are ordered by turn, then role and content, with null turns last. Duplicate rows are kept as separate
    turns. A null role, text, part or parts array is treated as empty. Null ids form one conversation. Other columns
    are ignored, nothing is truncated, and empty input returns no rows.
    """
    parts = coalesce("parts", array().cast(f"array<{PART_SCHEMA}>"))
    # Wrap the id in a struct to make the join key null-safe.
    chunk_cols = [
        struct("conv_id").alias("conversation"),
        chunk_index(turns_per_piece).alias("piece"),
    ]
    normalized_df = messages.select(
        *chunk_cols,
        "turn",
        "role",
        transform(parts, lambda p: visitor.visit(p)).alias("visited"),
    )
    attachment_indices = array_compact(
        transform("visited", lambda part, i: when(part["kind"].isNotNull(), i))
    )
    turn_window = Window.partitionBy(*_SECTION_KEYS).orderBy(*_TURN_ORDER)

    def sum_preceding(value: Column) -> Column:
        return (
            F.sum(value).over(
                turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    def build_attachment(part_index: Column, attachment_index: Column) -> Column:
        part = col("visited")[part_index]
        placeholder = format_string(
            "<|%s_%d|>", part["kind"], col("attached_before") + attachment_index + 1
        )
        fields = [part[name].alias(name) for name in ("kind", "uri", "tokens")]
        return struct(placeholder.alias("placeholder"), *fields)

    header = concat(
        lit(TURN_START),
        replace(escape(col("role")), lit("\n"), lit(ROLE_BREAK)),
        lit("\n"),
    )
    turns = (
        _assign_sections(
            normalized_df.withColumn("attached_at", attachment_indices), turns_per_piece
        )
        .withColumn(
            "attached_before",
            null_to_zero("attached_earlier") + sum_preceding(size("attached_at")),
        )
        .withColumn("attachments", transform("attached_at", build_attachment))
        .withColumns(
            {
                "header_bytes": octet_length(header),
                "text": concat(header, _render_content(), lit(TURN_END)),
            }
        )
        .withColumn("offset", sum_preceding(octet_length("text")))
    )
    start = col("offset") + col("header_bytes")
    end = col("offset") + octet_length("text") - len(TURN_END)
    loss_span = when(
        col("role").isin(*loss_roles), struct(start.alias("start"), end.alias("end"))
    )
    turn = struct("offset", "text", "attachments", loss_span.alias("loss_span"))
    token_count = aggregate(
        "attachments.tokens", lit(0).cast("long"), lambda acc, x: acc + x
    )
    sorted_turns = sort_array(collect_list(turn))
    sections = turns.groupBy(*_SECTION_KEYS).agg(
        sorted_turns.alias("turns"), F.sum(token_count).alias("tokens")
    )
    return sections.select(
        "conversation.conv_id",
        "piece",
        "section",
        array_join("turns.text", "").alias("text"),
        array_compact("turns.loss_span").alias("loss_spans"),
        flatten("turns.attachments").alias("attachments"),
        col("tokens").alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``(role, text)`` structs. Placeholders are left unchanged."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = replace(
            substr(header, lit(len(TURN_START) + 1)), lit(ROLE_BREAK), lit("\n")
        )
        return struct(
            unescape(role).alias("role"),
            unescape(substr(turn, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(
            substr(text.cast("binary"), start + 1, end - start).cast("string")
        )

    return transform(loss_spans, extract_span)

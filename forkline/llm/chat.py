"""Format conversations with typed content parts as training text, using only built-in Spark functions.

A turn is rendered as `<|im_start|>role`, a newline, its parts one per line, `<|im_end|>` and a
newline. An image, audio clip or document is rendered as a placeholder such as `<|image_2|>`, numbered
sequentially within the conversation. Every control token starts with `<|`, which escaped text never contains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.evaluation import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Schema of a content part. `type` is text, image, audio or document; all other fields are optional.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def escape(text: Column) -> Column:
    """Escape control tokens by adding a backslash wherever `<` and `|` are separated by zero or more backslashes."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


@dataclass(frozen=True)
class PartVisitor:
    """Converts each type of content part to text or an attachment, and estimates its token count.

    Text tokens are estimated from the text length. An attachment whose size is missing, or not a positive
    number, counts as one patch, second or page. Subclass to implement another model's rules.
    """

    chars_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    tokens_per_turn: int = 5

    def visit(self, part: Column) -> Column:
        """Return a struct of `kind`, `text`, `uri` and `tokens`. Null parts and unknown types are treated as text."""
        kind = F.lower(part["type"])
        return (
            F.when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        return make_flat_part(
            "text", F.ceil(F.length(text) / self.chars_per_token), text=text
        )

    def visit_image(self, part: Column) -> Column:
        width_patches, height_patches = (
            F.ceil(_sanitize_size(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return make_flat_part("image", width_patches * height_patches, uri=part["uri"])

    def visit_audio(self, part: Column) -> Column:
        return make_flat_part(
            "audio",
            F.ceil(_sanitize_size(part["seconds"]) * self.tokens_per_second),
            uri=part["uri"],
        )

    def visit_document(self, part: Column) -> Column:
        return make_flat_part(
            "document",
            _sanitize_size(part["pages"]) * self.tokens_per_page,
            uri=part["uri"],
        )


def make_flat_part(
    kind: str,
    token_count: Column,
    text: Column | None = None,
    uri: Column | None = None,
) -> Column:
    """Build the struct returned by `PartVisitor` methods. A part with null text is an attachment."""
    schema = "struct<kind: string, text: string, uri: string, tokens: long>"
    return F.struct(F.lit(kind), F.lit(text), F.lit(uri), token_count).cast(schema)


def _sanitize_size(value: Column) -> Column:
    return F.when((value > 0) & (value < 2**31), value.cast("double")).otherwise(1.0)


def _normalize_parts(turns_df: DataFrame) -> Column:
    """Conform each turn's parts to `PART_FIELDS`. A turn without parts uses its `text` as a single part."""

    def conform_to_schema(fields: dict[str, Column]) -> Column:
        return F.struct(
            *(
                F.lit(fields.get(name)).try_cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )

    fallback_parts = F.array(
        conform_to_schema(
            {"text": F.coalesce("text", F.lit(""))}
            if "text" in turns_df.columns
            else {}
        )
    )
    if not dict(turns_df.dtypes).get("parts", "").startswith("array<struct<"):
        return fallback_parts
    field_names = turns_df.schema["parts"].dataType.elementType.names
    typed_parts = F.transform(
        "parts",
        lambda part: conform_to_schema({name: part[name] for name in field_names}),
    )
    return F.when(F.size("parts") > 0, typed_parts).otherwise(fallback_parts)


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` or `parts`, with one shuffle. Other columns are ignored.

    Each output row has `conv_id`, `segment` and:
    - `formatted`, the training text, and `turn_starts`, the offset of each turn in it;
    - `loss_spans`: `turn_no`, `start` and `length` of each text part of the trained role;
    - `attachments`: `number`, `turn_no`, `kind`, `uri`, `start` and `tokens` of each placeholder;
    - `expanded_tokens`, the token count once the placeholders are expanded.
    Offsets are zero-based and in code points, and `turn_no` is an index into `turn_starts`.

    Each conversation becomes one row, which must fit in a single task. For unbounded logs, set
    `turns_per_segment` to emit one row per range of that many turn numbers, which distributes a very
    large conversation across the cluster.

    Turns are ordered by `turn`, nulls last, with ties broken by role and content; duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Roles are percent-encoded so that, like escaped text, they cannot break the template.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_segment)
        if turns_per_segment
        else F.lit(0).cast("long")
    )
    conversation_window = Window.partitionBy("conv_id", "segment")
    role = F.coalesce("role", F.lit(""))
    turn_no = (
        F.row_number().over(
            conversation_window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
        )
        - 1
    )
    parts_df = (
        turns_df.select(
            "conv_id",
            segment.alias("segment"),
            "turn",
            role.alias("role"),
            _normalize_parts(turns_df).alias("parts"),
        )
        .withColumns({"turn_no": turn_no, "part_count": F.size("parts")})
        .select(
            "conv_id",
            "segment",
            "role",
            "turn_no",
            "part_count",
            F.posexplode("parts").alias("part_no", "part"),
        )
        .withColumn("part", visitor.visit(F.col("part")))
        .select("*", "part.*")
        .drop("part")
    )

    running_window = conversation_window.orderBy("turn_no", "part_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first_part = F.col("part_no") == 0
    is_last_part = F.col("part_no") == F.col("part_count") - 1
    placeholder = F.format_string("<|%s_%d|>", "kind", "number")
    rendered_df = (
        parts_df.withColumn("attached", F.col("text").isNull())
        .withColumn("number", F.count_if("attached").over(running_window))
        .withColumn(
            "lead",
            F.when(
                is_first_part, F.concat(F.lit(TURN_START), F.url_encode("role"))
            ).otherwise(""),
        )
        .withColumn("body", F.coalesce(escape(F.col("text")), placeholder))
        .withColumn(
            "piece",
            F.concat(
                "lead",
                F.lit("\n"),
                "body",
                F.when(is_last_part, TURN_END).otherwise(""),
            ),
        )
        .withColumns(
            {"length": F.length("body").cast("long"), "piece_length": F.length("piece")}
        )
        .withColumn(
            "offset", F.sum("piece_length").over(running_window) - F.col("piece_length")
        )
        .withColumn("start", F.col("offset") + F.length("lead") + 1)
    )

    def collect_sorted(condition: Column, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, value)))

    is_loss_span = (F.col("role") == trained_role) & ~F.col("attached")
    attachment = F.struct("number", "turn_no", "kind", "uri", "start", "tokens")
    return rendered_df.groupBy("conv_id", "segment").agg(
        F.array_join(
            collect_sorted(F.lit(True), F.struct("offset", "piece"))["piece"], ""
        ).alias("formatted"),
        collect_sorted(is_first_part, F.col("offset")).alias("turn_starts"),
        collect_sorted(is_loss_span, F.struct("turn_no", "start", "length")).alias(
            "loss_spans"
        ),
        collect_sorted(F.col("attached"), attachment).alias("attachments"),
        (F.sum("tokens") + visitor.tokens_per_turn * F.count_if(is_first_part)).alias(
            "expanded_tokens"
        ),
    )


def parse_conversations(conversations_df: DataFrame) -> DataFrame:
    """Parse formatted conversations, adding `turns` (structs of `role` and `text`) and the unescaped `loss_text`."""

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substring_index(raw_turn, "\n", 1)
        text = F.substring(
            raw_turn,
            F.length(role) + 2,
            F.length(raw_turn) - F.length(role) - 1 - len(TURN_END),
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        # Seeking to a code point is linear in its offset, so index into the turn rather than the whole conversation.
        start = span["start"] - F.get("turn_starts", span["turn_no"]) - len(TURN_START)
        return unescape(
            F.substring(F.get("turns", span["turn_no"]), start + 1, span["length"])
        )

    raw_turns = F.filter(F.split("formatted", rf"\Q{TURN_START}\E"), lambda _, i: i > 0)
    return (
        conversations_df.withColumn("turns", evaluate_once(raw_turns))
        .withColumn(
            "loss_text", F.array_join(F.transform("loss_spans", extract_span_text), "")
        )
        .withColumn("turns", F.transform("turns", parse_turn))
    )

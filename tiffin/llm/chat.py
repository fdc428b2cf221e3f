"""Format multimodal conversations for training, using only built-in Spark functions.

A turn has a role and a list of parts: text, image, audio or document. A visitor flattens the parts
in order. Text is escaped, and each attachment is replaced by a placeholder, with its URI and
expanded token count recorded. The chat template is::

    <s>[user]What is this?<image></s><s>[assistant]A cat.</s>

Text and roles cannot inject template markers, because ``&``, ``<``, ``[`` and ``]`` are escaped as
character references. Offsets are zero-based code point positions within the conversation.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from tiffin.functions import named_struct
from tiffin.operators.ordered import running_sum, with_window_columns

_PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_TYPE = f"array<struct<{', '.join(map(': '.join, _PART_FIELDS.items()))}>>"

_OPEN, _CLOSE = "<s>", "</s>"
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;", "]": "&rsqb;"}
_MARKER_TOKENS = 3


def text_parts(text: Column) -> Column:
    """Build the parts array for a plain-text turn."""
    values = {"type": lit("text"), "text": text}
    fields = {
        name: values.get(name, lit(None)).cast(dtype)
        for name, dtype in _PART_FIELDS.items()
    }
    return array(named_struct(**fields))


def escape(text: Column) -> Column:
    """Escape the template's reserved characters. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    for character, reference in _ESCAPES.items():
        text = replace(text, lit(character), lit(reference))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by ``escape``."""
    for character, reference in reversed(_ESCAPES.items()):
        text = replace(text, lit(reference), lit(character))
    return text


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the type of a content part."""

    def __call__(self, part: Column) -> Column:
        """Dispatch on type. An unknown or null type is a document if ``uri`` is set, else text."""
        part_type = part["type"]
        is_text = (part_type == "text") | (
            ~part_type.eqNullSafe("document") & part["uri"].isNull()
        )
        return (
            when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(is_text, self.text(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part, which has ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part, which has ``uri`` and ``pages``."""


def _estimate_tokens(text: Column) -> Column:
    return ceil(octet_length(text) / 4)


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Maps each part to a struct of ``kind``, ``shown`` (rendered text), ``uri`` and ``tokens``.

    Images use one token per square patch; audio and document token counts scale with length. A
    missing or invalid size defaults to one patch, one token or one page, respectively.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    text_tokens: Callable[[Column], Column] = _estimate_tokens

    def text(self, part: Column) -> Column:
        n_tokens = self.text_tokens(coalesce(part["text"], lit(""))).cast("long")
        return named_struct(
            kind="text", shown=escape(part["text"]), uri=part["uri"], tokens=n_tokens
        )

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_to_positive_int(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._placeholder("image", part, patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio",
            part,
            _ceil_to_positive_int(part["seconds"] * self.tokens_per_second),
        )

    def document(self, part: Column) -> Column:
        return self._placeholder(
            "document",
            part,
            _ceil_to_positive_int(part["pages"]) * self.tokens_per_page,
        )

    def _placeholder(self, kind: str, part: Column, n_tokens: Column) -> Column:
        return named_struct(
            kind=kind, shown=f"<{kind}>", uri=part["uri"], tokens=n_tokens
        )


def format_conversations(
    turns: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    trained_role: str = "assistant",
    segment_chars: int = 2**18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (of type ``PARTS_TYPE``).

    Returns ``conv_id``, ``offset``, ``text``, ``n_turns``, ``n_tokens``, ``loss_spans`` (start and
    length of each text part from ``trained_role``) and ordered ``attachments`` (kind, uri,
    placeholder start, tokens). Each conversation produces one row, unless it exceeds
    ``segment_chars``. It is then split at turn boundaries into segments of roughly that length,
    which can be concatenated in ``offset`` order.

    A null role, text or parts array is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last. Rows with duplicate turn numbers are all kept,
    ordered by role and then content. Other columns are ignored; empty input gives an empty result.
    """
    rendered = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        "role",
        concat(lit(f"{_OPEN}["), escape(col("role")), lit("]")).alias("opening"),
        transform(coalesce("parts", array()), lambda part: flattener(part)).alias(
            "pieces"
        ),
    )
    text = concat("opening", array_join("pieces.shown", ""), lit(_CLOSE))
    order_by = ["unnumbered", "turn", "role", "pieces"]
    with_offsets = with_window_columns(
        rendered, ["conv_id"], order_by, end=running_sum(length(text))
    )
    with_offsets = with_offsets.withColumns(
        {
            "offset": col("end") - length(text),
            "lengths": transform("pieces.shown", lambda part_text: length(part_text)),
        }
    )

    def add_span(part: Column, index: Column) -> Column:
        start = (
            col("offset") + length("opening") + _array_sum(F.slice("lengths", 1, index))
        )
        return part.withField("start", start).withField("length", get("lengths", index))

    is_trained_role = col("role").eqNullSafe(trained_role)
    loss_parts = F.filter(
        "located", lambda part: is_trained_role & (part.kind == "text")
    )
    attachment_parts = F.filter("located", lambda part: part.kind != "text")
    turn = named_struct(
        offset=col("offset"),
        text=text,
        tokens=_array_sum(col("pieces.tokens")) + _MARKER_TOKENS,
        loss_spans=_select_struct_fields(loss_parts, "start", "length"),
        attachments=_select_struct_fields(
            attachment_parts, "kind", "uri", "start", "tokens"
        ),
    )
    segments = (
        with_offsets.withColumn("located", transform("pieces", add_span))
        .groupBy("conv_id", floor(col("offset") / segment_chars))
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    return segments.select(
        "conv_id",
        array_min("turns.offset").alias("offset"),
        array_join("turns.text", "").alias("text"),
        size("turns").alias("n_turns"),
        _array_sum(col("turns.tokens")).alias("n_tokens"),
        flatten("turns.loss_spans").alias("loss_spans"),
        flatten("turns.attachments").alias("attachments"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role, content = (substring_index(turn, "]", count) for count in (1, -1))
        return named_struct(
            role=unescape(substring_index(role, "[", -1)), text=unescape(content)
        )

    return transform(array_remove(split(text, _CLOSE), ""), parse_turn)


def extract_loss_text(text: Column, offset: Column, loss_spans: Column) -> Column:
    """Return the training target: the unescaped text of all loss spans, with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(text, (span.start - offset + 1).cast("int"), span["length"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _ceil_to_positive_int(value: Column) -> Column:
    return when(value.between(1, 2**31), ceil(value)).otherwise(1)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), operator.add)


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda struct: named_struct(**{name: struct[name] for name in names})
    )

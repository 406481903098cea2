"""Format canonical turns as training text with a loss mask, and parse it, using only Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tillroll.functions.evaluation import prevent_pushdown

SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as ``<turn>role<says>text</turn>`` followed by a newline.

    A marker inside a role or text is escaped with a backslash after its first character, as in
    ``<\/turn>``. An already escaped marker gets one more backslash. This prevents turn injection,
    keeps escaping reversible, and leaves text without markers unchanged.
    """

    start: str = "<turn>"
    separator: str = "<says>"
    end: str = "</turn>"
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.start, self.separator, self.end}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "Markers must differ, and each must be a name in angle brackets"
            )

    def escape(self, text: Column) -> Column:
        """Escape all template markers in ``text``."""
        return regexp_replace(text, f"<(?={self._marker_tail()})", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return regexp_replace(text, rf"<\\(?={self._marker_tail()})", "<")

    def format(self, chats: DataFrame) -> DataFrame:
        """Replace ``turns`` with ``formatted`` and ``loss_spans``, overwriting them if they exist.

        The spans cover the text of turns in ``loss_roles``. They are end-exclusive UTF-8 byte
        offsets, as required by a byte-level tokenizer. Null roles and texts are treated as empty.
        An empty ``turns`` array produces an empty string, and a null array produces nulls.
        """

        def escape_turn(turn: Column) -> Column:
            role, text = (
                self.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
            )
            return struct(
                concat(lit(self.start), role, lit(self.separator)).alias("head"),
                text.alias("text"),
                turn.role.isin(*self.loss_roles).alias("has_loss"),
            )

        def count_bytes(turn: Column) -> Column:
            return (
                octet_length(turn.head) + octet_length(turn.text) + len(suffix.encode())
            )

        def get_loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(suffix.encode())
            return when(turn.has_loss, struct(end - octet_length(turn.text), end))

        suffix = f"{self.end}\n"
        formatted_turns = transform(
            "turns", lambda turn: concat(turn.head, turn.text, lit(suffix))
        )
        spans = zip_with("turns", _prefix_sums("turns", count_bytes), get_loss_span)
        return (
            chats.withColumn("turns", prevent_pushdown(transform("turns", escape_turn)))
            .withColumn("formatted", array_join(formatted_turns, ""))
            .withColumn("loss_spans", array_compact(spans).cast(SPANS_TYPE))
            .drop("turns")
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            header, text = (
                substring_index(formatted_turn, self.separator, side)
                for side in (1, -1)
            )
            role = substr(header, lit(len(self.start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        formatted_turns = array_remove(split(formatted, re.escape(f"{self.end}\n")), "")
        return transform(formatted_turns, parse_turn)

    def loss_texts(self, formatted_bytes: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text of each loss span from the formatted UTF-8 bytes."""

        def extract_text(span: Column) -> Column:
            span_bytes = substring(
                formatted_bytes, span.start + 1, span.end - span.start
            )
            return self.unescape(span_bytes.cast("string"))

        return transform(spans, extract_text)

    def _marker_tail(self) -> str:
        suffixes = (
            re.escape(marker[1:]) for marker in (self.start, self.separator, self.end)
        )
        return rf"\\*+(?:{'|'.join(suffixes)})"


def _prefix_sums(array_column: str, value_fn: Callable[[Column], Column]) -> Column:
    """Return the inclusive prefix sums of ``value_fn`` over the elements of an array.

    Each step doubles the stride. Appending the sums one at a time would take quadratic time.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    last_step = log2(greatest(size(array_column), lit(1))).cast("int")
    return aggregate(
        sequence(lit(0), last_step), transform(array_column, value_fn), scan_step
    )

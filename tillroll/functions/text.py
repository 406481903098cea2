"""Column expressions for product labels, tokenization and bigrams."""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    when,
    zip_with,
)

# In Java regexes, \s matches only ASCII whitespace.
WHITESPACE_CHARS = r"\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}"
PUNCTUATION_PATTERN = rf"[^\p{{L}}\p{{N}}_{WHITESPACE_CHARS}]"
# Java matches explicitly listed characters with a bitmap, several times faster than Unicode classes.
PLAIN_CHARS = f"{ascii_lowercase}{digits} "


def product_label(
    category: Column | str = "category", style: Column | str = "style_tag"
) -> Column:
    """A name such as ``'Jacket (Casual)'``, null if either part is null."""
    return concat(category, lit(" ("), style, lit(")"))


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens, returning an empty array for null.

    Punctuation is removed rather than replaced, so ``'Well-made'`` becomes ``'wellmade'``.
    """
    return array_remove(split(normalize_text(text), " "), "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase text, strip punctuation and convert whitespace to spaces, ready for ``tokenize``."""
    lowercased = lower(coalesce(text, lit("")))
    cleaned = regexp_replace(
        lowercased, f"[[^{PLAIN_CHARS}]&&{PUNCTUATION_PATTERN}]", ""
    )
    is_plain = cleaned.rlike(rf"^[{PLAIN_CHARS}]*\z")
    return when(is_plain, cleaned).otherwise(
        regexp_replace(cleaned, f"[{WHITESPACE_CHARS}]", " ")
    )


def bigrams(tokens: Column) -> Column:
    """Join each pair of adjacent tokens with a space; empty for fewer than two tokens."""
    n_bigrams = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda first, second: concat(first, lit(" "), second),
    )

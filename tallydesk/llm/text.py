"""Text sanitization and word-splitting rules shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace delimits words.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def first_words(text: Column, n: Column) -> Column:
    """Truncate the text after its `n`-th word, preserving the original whitespace."""
    parts = F.split(
        F.ltrim(text, F.lit(WHITESPACE_CHARS)), WHITESPACE_PATTERN, (n + 1).cast("int")
    )
    remainder_length = F.zeroifnull(F.length(F.get(parts, n.cast("int"))))
    return F.rtrim(
        F.left(text, F.length(text) - remainder_length), F.lit(WHITESPACE_CHARS)
    )

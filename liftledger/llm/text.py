"""Column expressions for document text."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters, and a pattern matching a run of any other characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same or a null ``doc_id``."""
    return F.struct(F.col("doc_id"), F.xxhash64(document_text()).alias("text_hash"))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in the text."""
    return F.size(words(text)).cast("long")


def remove_chars(text: Column, characters: str) -> Column:
    """Remove a small set of characters. One literal replace per character is several times faster than a regex."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), characters, text)


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return remove_chars(text, WHITE_SPACE)


def shifted(items: Column, width: int) -> list[Column]:
    """Return ``width`` equal-length slices whose n-th elements form the n-th sliding window over ``items``."""
    n_windows = F.greatest(F.size(items) - width + 1, F.lit(0))
    return [F.slice(items, start, n_windows) for start in range(1, width + 1)]

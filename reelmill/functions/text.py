"""Column expressions for tokenization, whitespace handling and tag normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def word_count(text: Column) -> Column:
    """Count words delimited by Unicode whitespace."""
    return F.regexp_count(text, F.lit(r"\P{IsWhite_Space}++"))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def join_stripped(texts: Column) -> Column:
    """Strip each string in an array and join with single spaces. Empty strings are preserved."""
    return F.array_join(F.transform(texts, strip), " ")


def tokenize_for_search(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters and digits, preserving order."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def clean_tags(tags: Column | str) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty ones. Null input gives []."""
    cleaned = F.transform(F.array_compact(tags), lambda tag: F.lower(F.trim(tag)))
    distinct = F.array_distinct(F.array_remove(cleaned, ""))
    return F.coalesce(distinct, F.array().cast("array<string>"))


def extract_mentions(text: Column | str) -> Column:
    """Extract the distinct @handles from text, in lowercase."""
    handles = F.regexp_extract_all(text, F.lit(r"@[A-Za-z0-9_-]+"), 0)
    return F.array_distinct(F.transform(handles, lambda handle: F.lower(handle)))

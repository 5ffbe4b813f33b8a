"""Word separator patterns and Spark expressions for tokenizing text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: ASCII whitespace, or every ASCII character except digits and lowercase letters.
WHITESPACE = r"[\x20\x09-\x0D]"
WHITESPACE_AND_PUNCTUATION = r"[\x20\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITESPACE) -> Column:
    """Split text into an array of words. Splitting on a literal space is much faster than on a regex."""
    space_delimited = F.regexp_replace(text, separators.replace(r"\x20", ""), " ")
    return F.array_remove(F.split(space_delimited, " "), "")

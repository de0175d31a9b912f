"""Column expressions for the word and letter rules of the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = "[^ \\t\\n\\x0B\\f\\r]+"
GAP = "[ \\t\\n\\x0B\\f\\r]+"


def whole(text: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z, every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text that is not null; none for white space alone."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def fold(doc_id: str | Column, folds: int) -> Column:
    """The part of 0 .. folds-1 that a document belongs to, by its id alone."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1))
                   .cast("string").cast("binary")) % folds

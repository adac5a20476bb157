"""Column expressions for text. Whitespace is the ASCII space and control characters 0x09 to 0x0D."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if nested lambdas use it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""

    def to_lowercase(value: Column) -> Column:
        translated = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
        is_ascii = F.length(value) == F.octet_length(value)
        return F.when(is_ascii, F.lower(value)).otherwise(translated)

    return let(text, to_lowercase)


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into whitespace-delimited words."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse whitespace to single spaces and trim both ends.

    Uses literal replacements where possible, as they are much cheaper than a regex.
    """
    spaced = or_empty(text)
    for character in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))

    def collapse_spaces(value: Column) -> Column:
        return F.when(
            value.contains("  "), F.regexp_replace(value, "  +", " ")
        ).otherwise(value)

    return F.trim(let(spaced, collapse_spaces))


def squeezed_word_count(text: Column) -> Column:
    """Count the words in text already processed by ``normalize_whitespace``."""
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return F.when(text == "", 0).otherwise(n_spaces + 1).cast("long")


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words."""
    return let(normalize_whitespace(text), squeezed_word_count)


def split_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds. Empty or null text yields one empty line."""
    return F.split(or_empty(text), "\n")


def remove_lines(text: ColumnOrName, line_numbers: ColumnOrName) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. Null text stays null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    return F.coalesce(
        F.when(F.size(line_numbers) > 0, let(split_lines(text), join_remaining_lines)),
        text,
    )

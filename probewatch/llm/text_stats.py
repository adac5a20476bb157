"""Per-row text statistics for heuristic quality filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.llm.documents import with_struct_fields
from probewatch.llm.expressions import (
    WORD_PATTERN,
    let,
    split_lines,
    or_empty,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add the following count columns, which are all 0 for a text with no words.

    * ``n_words``: whitespace-delimited words;
    * ``word_chars``: code points in those words;
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by any occurrence of a repeated word trigram.
    """
    non_blank_lines = F.filter(
        split_lines("text"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(or_empty("text"), F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _n_repeats),
            "n_repeat_words": _n_words_in_repeats(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, let(split_words("text"), compute_stats))


def is_short_or_repetitive(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Return whether a text is too short or repetitive, using the ``with_text_stats`` columns."""
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (n_words < min_words) | (100 * n_repeat_words > max_repeat_percent * n_words)


def _n_repeats(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _n_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts all n-grams by hash to find candidate duplicates, then sorts only those few candidates by
    their words to rule out hash collisions.
    """

    def pack_ngrams(hashes: Column) -> Column:
        def pack_hash_and_start(first_hash: Column, start: Column) -> Column:
            ngram_hash = sum(
                (hashes[start + i] * 1021**i for i in range(1, REPEAT_WINDOW)),
                first_hash,
            )
            return F.shiftleft(ngram_hash, 32) + start

        n_ngrams = F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0))
        return F.transform(F.slice(hashes, 1, n_ngrams), pack_hash_and_start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.slice(words, start + 1, REPEAT_WINDOW).alias("words"), start.alias("at")
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.sequence(ngram["at"], ngram["at"] + (REPEAT_WINDOW - 1))

    packed_ngrams = let(
        F.transform(words, lambda word: F.hash(word).cast("long")), pack_ngrams
    )
    candidates = _keep_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _keep_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once.

    The key must be a prefix of the elements' sort order, so that equal keys sort adjacently.
    """

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)

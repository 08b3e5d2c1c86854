"""Word, character, line and repetition statistics for text, in pure Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPETITION_WINDOW_SIZE = 5


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 if it is null. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: words, and the code points in them
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_non_letters``: subsets of those code points
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    * ``n_doubled_words``: words equal to the previous word
    * ``n_repeat_words``: words covered by any 5-gram that occurs more than once in the text
    """
    text = F.coalesce(text, F.lit(""))

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, f"{pattern}+", ""))

    def build_statistics(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": count_chars_excluding("[^#*$%&|<>]"),
            "n_capitals": count_chars_excluding(r"\P{Lu}"),
            "n_non_letters": count_chars_excluding(
                rf"[a-z{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]"
            ),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_doubled_words": F.size(
                F.filter(parts.words, lambda word, i: word == F.get(parts.words, i - 1))
            ),
            "n_repeat_words": F.when(
                F.size(parts.words) > _REPETITION_WINDOW_SIZE,
                _count_repeated_words(parts.words),
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_statistics)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. An inlined expression would be re-evaluated per array element."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate n-grams. Sorting by a 64-bit hash keeps this O(n log n) even for repetitive text."""
    starts = F.sequence(F.lit(0), F.size(words) - _REPETITION_WINDOW_SIZE)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *[words[start + i] for i in range(_REPETITION_WINDOW_SIZE)]
        ),
    )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(ngrams, i - 1).hash) | (
                ngram.hash == F.get(ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        lengths = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.get(duplicate_starts, i + 1) - start, F.lit(_REPETITION_WINDOW_SIZE)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    def count_from_hashes(ngram_hashes: Column) -> Column:
        ngrams = F.sort_array(
            F.arrays_zip(ngram_hashes, starts).cast(
                "array<struct<hash: bigint, start: int>>"
            )
        )
        has_duplicates = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(
            has_duplicates,
            _let(_let(ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return _let(hashes, count_from_hashes)

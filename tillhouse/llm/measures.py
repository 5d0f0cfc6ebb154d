"""Counts and ratios that describe how much a text looks like prose, as one expression of built-in functions.

A word is a run of characters other than ASCII white space. A line ends at ``\\n`` and counts only if it has a word.
No step takes more than a sort of the words, so long texts are safe.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat,
    flatten,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import evaluate_once

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by at this are from have not or".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    *"de la le et les du un une est que qui dans pour pas par sur au en ce il".split(),
    *"el y los del se las por con no una su para es al lo como".split(),
)

_WINDOW = 3
# A text of up to 2 GB has fewer than 2**30 words.
_POSITION_BITS = 30


def text_metrics(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of counts and ratios. A ratio over nothing is 0.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    lines that equal an earlier one, and ``n_repeat_words`` the words in any three-word window that occurs twice.
    """
    words = array_remove(split(_normalise_whitespace(text), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = evaluate_once(
        words,
        lambda bound: evaluate_once(
            lines, lambda filled: _counts(text, bound, filled, stop_words)
        ),
    )
    return evaluate_once(counts, _with_ratios)


def _normalise_whitespace(text: Column) -> Column:
    """Splitting at one fixed character is far quicker than splitting at a pattern."""
    return regexp_replace(text, r"[\x09-\x0D]", " ")


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    spellings = sorted(
        {
            spelling
            for word in stop_words
            for spelling in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > _WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: F.left(ltrim(line), lit(1)).isin("-", "*", "•")
            )
        ),
        "n_cut_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_ratios(counts: Column) -> Column:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_ratio": ("n_capitals", "word_chars"),
        "digit_ratio": ("n_digits", "word_chars"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "cut_line_ratio": ("n_cut_lines", "n_lines"),
    }
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return struct(
        *(counts[name].alias(name) for name in reported),
        *(
            (counts[part] / greatest(counts[whole], lit(1))).alias(name)
            for name, (part, whole) in ratios.items()
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers is cheap, so hashes first narrow down the windows; the few that are left are compared as text."""

    def by_hash(window: Column, start: Column) -> Column:
        return shiftleft(xxhash64(window), _POSITION_BITS).bitwiseOR(start)

    def by_text(hashed: Column) -> Column:
        start = hashed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, _WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    shifted = (
        F.slice(words, 1 + offset, size(words) - _WINDOW + 1)
        for offset in range(_WINDOW)
    )
    run_together = reduce(
        lambda left, right: zip_with(left, right, lambda a, b: concat(a, b)), shifted
    )
    likely = _values_with_duplicate_keys(
        transform(run_together, by_hash),
        lambda hashed: shiftright(hashed, _POSITION_BITS),
    )
    certain = _values_with_duplicate_keys(
        transform(array_distinct(likely), by_text), lambda found: found["text"]
    )
    covered = transform(
        certain["start"], lambda start: sequence(start, start + (_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered)))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Once or twice, each value whose key, by which the values sort first, is also another's."""

    def if_equal(value: Column, following: Column) -> Column:
        return when(key(value) == key(following), array(value, following)).otherwise(
            array()
        )

    def neighbours(ordered: Column) -> Column:
        return flatten(zip_with(ordered, F.slice(ordered, 2, size(ordered)), if_equal))

    return evaluate_once(sort_array(values), neighbours)

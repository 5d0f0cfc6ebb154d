"""Heuristic quality rules: a table of thresholds, compiled into a single projection with no Python UDFs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, lit, size, when

from tillhouse.llm.corpus import evaluate_once, text_or_empty, with_struct_fields
from tillhouse.llm.measures import STOP_WORDS, text_metrics


class Threshold(NamedTuple):
    """Bounds on ``measure``, a field of ``text_metrics``. A text outside the bounds violates ``rule``."""

    rule: str
    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self, metrics: Column) -> Column:
        value = metrics[self.measure]
        too_low = lit(False) if self.least is None else value < self.least
        return too_low if self.most is None else too_low | (value > self.most)


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repetitive", "repeat_word_ratio", most=0.5),
)

THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("odd_word_length", "mean_word_length", least=2.5, most=12),
    Threshold("many_symbols", "symbols_per_word", most=0.2),
    Threshold("shouting", "capital_ratio", most=0.5),
    Threshold("many_digits", "digit_ratio", most=0.3),
    Threshold("few_stop_words", "stop_word_ratio", least=0.04),
    Threshold("repeated_lines", "dup_line_ratio", most=0.5),
    Threshold("only_bullets", "bullet_line_ratio", most=0.9),
    Threshold("cut_off_lines", "cut_line_ratio", most=0.5),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_metrics`` fields, ``broken_rules`` in threshold order, and ``kept`` (true if no rule is violated).

    Bounds are inclusive. All metrics are 0 for a null or empty text, so it fails as too short. Each row is evaluated
    independently, without a shuffle. The default stop words cover English, German, French and Spanish.
    """

    def evaluate_rules(metrics: Column) -> Column:
        rule_names = array(
            *(
                when(threshold.broken(metrics), threshold.rule)
                for threshold in thresholds
            )
        )
        violations = array_compact(rule_names.cast("array<string>"))
        return metrics.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    return with_struct_fields(
        documents,
        evaluate_once(text_metrics(text_or_empty(), stop_words), evaluate_rules),
    )

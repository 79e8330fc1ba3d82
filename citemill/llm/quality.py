"""Filter low-quality text with a short-circuiting rule cascade, using only Spark expressions.

A text is rejected if it fails any rule, so rule order affects the cost but never which texts pass.
Rules are profiled on a sample, and those with the most rejections per unit cost run first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.llm.frames import nest_columns, let, unnest_columns

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The signals that ``evaluate_quality`` reports.
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _count_repeated_trigram_words(words: Column, above: Column | int = 0) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Counts that do not exceed ``above`` may be returned as 0 to avoid sorting the trigrams.
    """

    def hash_trigram(pos: Column) -> Column:
        return F.xxhash64(words[pos], words[pos + 1], words[pos + 2])

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["run"].isin(
                F.get(sorted_trigrams, i - 1)["run"],
                F.get(sorted_trigrams, i + 1)["run"],
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["place"]
        positions = F.flatten(F.transform(starts, lambda pos: F.sequence(pos, pos + 2)))
        return F.size(F.array_distinct(positions))

    def count_repeated_words(trigrams: Column) -> Column:
        indexed_trigrams = F.transform(
            trigrams,
            lambda trigram, i: F.struct(trigram.alias("run"), i.alias("place")),
        )
        # Each duplicate covers at most six words: its own three and those of the first occurrence.
        upper_bound = 6 * (F.size(trigrams) - F.size(F.array_distinct(trigrams))).cast(
            "bigint"
        )
        return F.when(upper_bound <= above, 0).otherwise(
            let(F.sort_array(indexed_trigrams), count_covered_words)
        )

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    return F.when(F.size(words) < 4, 0).otherwise(let(trigrams, count_repeated_words))


@dataclass(frozen=True)
class QualitySignals:
    """Text signals available to rules. Each is computed only when a rule that reads it runs.

    Words are separated by ASCII whitespace, and blank lines are ignored. Characters are code
    points, and symbols are ``#*$%&|<>``. A duplicate line equals an earlier one.
    ``mostly_repeats`` is true if ``n_repeat_words`` exceeds half the word count.
    """

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_capitals: Column
    n_digits: Column
    n_lines: Column
    n_dup_lines: Column
    n_repeat_words: Column
    mostly_repeats: Column

    @classmethod
    def of(cls, text: Column, words: Column) -> QualitySignals:
        """Build the signals from a non-null ``text`` and its ``words``."""
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_lines": F.size(lines),
            "n_dup_lines": let(
                lines,
                lambda bound_lines: F.size(bound_lines)
                - F.size(F.array_distinct(bound_lines)),
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        counts = {name: count.cast("bigint") for name, count in counts.items()}
        threshold = F.size(words) / 2
        return cls(
            text,
            **counts,
            mostly_repeats=_count_repeated_trigram_words(words, above=threshold)
            > threshold,
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true for texts to reject."""

    name: str
    rejects: Callable[[QualitySignals], Column]


BASE_RULES = (
    QualityRule("too_short", lambda text: text.n_words < 50),
    QualityRule("repeated_phrases", lambda text: text.mostly_repeats),
)
RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda text: 10 * text.n_symbols > text.n_words),
    QualityRule("repeated_lines", lambda text: 2 * text.n_dup_lines > text.n_lines),
    QualityRule("shouting", lambda text: 2 * text.n_capitals > text.word_chars),
    QualityRule("numbers", lambda text: 2 * text.n_digits > text.word_chars),
    QualityRule(
        "word_length",
        lambda text: ~text.word_chars.between(2 * text.n_words, 20 * text.n_words),
    ),
)


def _with_signals(build_expr: Callable[[QualitySignals], Column]) -> Column:
    """Apply ``build_expr`` to the signals of the ``text`` column, splitting it into words once."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return let(
        words, lambda bound_words: build_expr(QualitySignals.of(text, bound_words))
    )


def _first_failed_rule(rules: Sequence[QualityRule], signals: QualitySignals) -> Column:
    """Return the name of the first failed rule, or null. Later rules are not evaluated."""
    names = [F.when(rule.rejects(signals), rule.name) for rule in rules]
    return F.coalesce(*names, F.lit(None).cast("string"))


@dataclass(frozen=True)
class RuleProfile:
    """Per-rule runtimes on a sample, and the text count for each combination of rule outcomes."""

    nanoseconds: Sequence[int]
    verdicts: Mapping[tuple[bool, ...], int]

    @classmethod
    def measure(
        cls, documents: DataFrame, rules: Sequence[QualityRule], sample_size: int
    ) -> RuleProfile:
        """Profile every rule on about ``sample_size`` texts, timing it with the JVM clock."""

        def nano_time() -> Column:
            return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
                "bigint"
            )

        def time_rule(rule: QualityRule, signals: QualitySignals) -> Column:
            rejects = F.coalesce(rule.rejects(signals), F.lit(False))
            return F.struct(
                nano_time().alias("start"),
                rejects.alias("rejects"),
                nano_time().alias("end"),
            )

        trials = _with_signals(
            lambda signals: F.array(*[time_rule(rule, signals) for rule in rules])
        )
        sample = documents.sample(
            min(1.0, sample_size / max(documents.count(), 1)), seed=0
        )
        trial_columns = [F.col("trials")[rule_idx] for rule_idx in range(len(rules))]
        durations = F.array(
            *[F.sum(trial["end"] - trial["start"]) for trial in trial_columns]
        )
        groups = sample.select(trials.alias("trials")).groupBy("trials.rejects")
        outcomes = groups.agg(
            F.count("*").alias("n"), durations.alias("times")
        ).collect()
        return cls(
            [
                sum(outcome.times[rule_idx] for outcome in outcomes)
                for rule_idx in range(len(rules))
            ],
            {tuple(outcome.rejects): outcome.n for outcome in outcomes},
        )

    def best_order(self) -> list[int]:
        """Order rule indices by rejections per unit cost among texts that pass earlier rules."""
        remaining, passing_counts, order = (
            set(range(len(self.nanoseconds))),
            dict(self.verdicts),
            [],
        )

        def score_rule(rule_idx: int) -> tuple[float, int]:
            cost = max(self.nanoseconds[rule_idx], 1)
            return (
                sum(n for rejects, n in passing_counts.items() if rejects[rule_idx])
                / cost,
                -cost,
            )

        while remaining:
            order.append(best_idx := max(remaining, key=score_rule))
            remaining.remove(best_idx)
            passing_counts = {
                rejects: n
                for rejects, n in passing_counts.items()
                if not rejects[best_idx]
            }
        return order


def order_rules(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, sample_size: int = 2000
) -> list[QualityRule]:
    """Order ``rules`` to reduce evaluation cost, based on a sample of ``documents``."""
    profile = RuleProfile.measure(documents, rules, sample_size)
    return [rules[rule_idx] for rule_idx in profile.best_order()]


def drop_low_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule. Null or empty text counts as too short."""
    ordered_rules = order_rules(documents, rules)
    return documents.filter(
        _with_signals(lambda text: _first_failed_rule(ordered_rules, text)).isNull()
    )


def evaluate_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``QUALITY_METRICS``, ``base_failed``, ``kept`` and ``rejected_by`` to every row.

    ``base_failed`` is true if the text fails any of the ``BASE_RULES``. ``rejected_by`` names the
    first failed rule, which depends on the profiled order if several would fail. All metrics are 0
    for a null text, and duplicate rows get the same result.
    """
    ordered_rules = order_rules(documents, rules)

    def build_report(signals: QualitySignals) -> Column:
        def add_rule_results(metrics: Column) -> Column:
            precomputed = replace(
                signals, **{name: metrics[name] for name in QUALITY_METRICS}
            )
            precomputed = replace(
                precomputed,
                mostly_repeats=2 * precomputed.n_repeat_words > precomputed.n_words,
            )
            base_failed = _first_failed_rule(BASE_RULES, precomputed).isNotNull()
            base_report = metrics.withField("base_failed", base_failed)
            return base_report.withField(
                "rejected_by", _first_failed_rule(ordered_rules, precomputed)
            )

        metrics = [getattr(signals, name).alias(name) for name in QUALITY_METRICS]
        return let(F.struct(*metrics), add_rule_results)

    result = F.col("report")
    return unnest_columns(
        nest_columns(documents, report=_with_signals(build_report)),
        **{name: result[name] for name in (*QUALITY_METRICS, "base_failed")},
        kept=result["rejected_by"].isNull(),
        rejected_by=result["rejected_by"],
    )

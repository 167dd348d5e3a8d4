"""Score document quality with weak supervision, using only built-in Spark functions.

Each rule evaluates one text metric and votes good, votes bad or abstains. Each rule's accuracy on
good and bad documents is estimated solely from agreement between rules, using
expectation-maximisation (Dawid and Skene, 1979). Documents are classified by their posterior
probability of being good, so a single bad vote from an unreliable rule does not filter them out.

Fitting needs only the document count per vote pattern. This aggregate covers the whole corpus and
has at most 3 ** len(rules) rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.llm.rows import WORD_PATTERN, materialize_result, unpack_columns
from repairlens.operators.frames import evaluate_once

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
REPEAT_WINDOW = 5

# Prior rule accuracy, and its weight as a pseudocount of documents.
_PRIOR_ACCURACY = 0.8
_PRIOR_WEIGHT = 2.0
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7

# Regular expressions for the count features.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_digits": r"[0-9]",
    "n_capital_runs": r"\p{Lu}{2,}+",
    "n_mark_runs": r"[!?#*$%&|<>=_~]{2,}+",
    "n_plain_words": (
        r"(?<!\S)[\p{Pi}(\"']?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[\p{Pf})\"'.,;:]*+[!?]?(?!\S)"
    ),
    "n_short_words": r"\s[\p{Ll}\p{Lo}]{1,3}+(?=\s[\p{L}])",
}


@dataclass(frozen=True)
class Rule:
    """A labelling function that compares a ratio of two metrics with good and bad thresholds.

    ``good`` may be above or below ``bad``. The rule abstains when the ratio is between the
    thresholds or the denominator is below ``evidence``.
    """

    name: str
    numerator: str
    denominator: str
    good: float
    bad: float
    evidence: int = 1

    def vote(self) -> Column:
        """Return a column that evaluates to GOOD, BAD or ABSTAIN."""
        ratio = F.try_divide(self.numerator, self.denominator)
        scaled_ratio = (ratio - self.good) / (self.bad - self.good)
        vote_expr = F.when(F.col(self.denominator) < self.evidence, ABSTAIN)
        return (
            vote_expr.when(scaled_ratio <= 0, GOOD)
            .when(scaled_ratio >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    Rule("digits", "n_digits", "word_chars", good=0.1, bad=0.4),
    Rule("shouting", "n_capital_runs", "n_words", good=0.1, bad=0.3),
    Rule("runs_of_marks", "n_mark_runs", "n_words", good=0.03, bad=0.15),
    Rule("plain_words", "n_plain_words", "n_words", good=0.85, bad=0.7),
    Rule("function_words", "n_short_words", "n_words", good=0.1, bad=0.05, evidence=30),
    Rule("sentence_ends", "n_ended_lines", "n_lines", good=0.8, bad=0.4, evidence=2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=0.2, bad=0.45, evidence=3),
    Rule(
        "repeated_phrases", "n_repeat_words", "n_words", good=0.2, bad=0.4, evidence=10
    ),
    Rule("vocabulary", "n_distinct_words", "n_words", good=0.4, bad=0.2, evidence=20),
)


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``function`` uses it for every element of an array."""
    return F.transform(F.array(value), function)[0]


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count words covered by duplicate windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_windows, i - 1)
            next_entry = F.get(sorted_windows, i + 1)
            return (entry["hash"] == prev_entry["hash"]) | (
                entry["hash"] == next_entry["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    return _bind_once(
        _bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows by 64-bit hash; collisions within one text are negligible."""

    def count_repeats(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _count_words_in_repeated_windows(hashes)
        )

    n_windows = F.size(words) - REPEAT_WINDOW + 1
    shifted = [F.slice(words, shift + 1, n_windows) for shift in range(REPEAT_WINDOW)]
    hashes = F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))
    return F.when(
        F.size(words) > REPEAT_WINDOW, _bind_once(hashes, count_repeats)
    ).otherwise(0)


def _compute_text_metrics(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    texts = docs.select(
        F.struct(*carry).alias("row"), F.coalesce(text, F.lit("")).alias("text")
    )
    words_and_lines = evaluate_once(
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_ended_lines": F.size(F.filter(lines, _ends_sentence)),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _PATTERNS.items()
        },
    }
    metric_columns = [
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    ]
    return texts.select("row", "text", words_and_lines).select("row", *metric_columns)


def _ends_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(3)).rlike(r"[.!?…。！？][\p{Pf})\"']?\s*$")


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _smoothed_rate(successes: float, total: float, prior: float) -> float:
    return (successes + prior * _PRIOR_WEIGHT) / (total + _PRIOR_WEIGHT)


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float = _PRIOR_ACCURACY
    on_bad: float = _PRIOR_ACCURACY

    def evidence(self, vote: int) -> float:
        """Return the vote's good-to-bad log-likelihood ratio, or 0 for a worse-than-chance rule."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model with a class prior for good documents and per-rule accuracies."""

    good_share: float
    accuracies: Sequence[RuleAccuracy]

    @classmethod
    def fit(cls, votes_df: DataFrame, n_rules: int) -> LabelModel:
        """Fit the model on the ``votes`` array column, using all rows."""
        if not 1 <= n_rules <= MAX_RULES:
            raise ValueError(f"The label model takes 1 to {MAX_RULES} rules")
        count_rows = votes_df.groupBy("votes").count().collect()
        pattern_counts = dict(
            sorted((tuple(votes), count) for votes, count in count_rows)
        )
        model = cls(0.5, [RuleAccuracy()] * n_rules)
        for _ in range(_MAX_ITERATIONS):
            previous = model
            model = model._refined(pattern_counts)
            if math.dist(model._parameters(), previous._parameters()) < _TOLERANCE:
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds = F.lit(_logit(self.good_share))
        for rule_idx, accuracy in enumerate(self.accuracies):
            vote_weights = F.lit(
                [accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += vote_weights[votes[rule_idx] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def _parameters(self) -> list[float]:
        rates = [
            rate for rule in self.accuracies for rate in (rule.on_good, rule.on_bad)
        ]
        return [self.good_share, *rates]

    def _refined(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
        good = [dict.fromkeys((BAD, ABSTAIN, GOOD), 0.0) for _ in self.accuracies]
        bad = [dict(counts) for counts in good]
        for votes, count in pattern_counts.items():
            log_odds = _logit(self.good_share) + sum(
                map(RuleAccuracy.evidence, self.accuracies, votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            for rule_idx, vote in enumerate(votes):
                good[rule_idx][vote] += expected_good
                bad[rule_idx][vote] += count - expected_good

        def estimate(counts: dict[int, float], label: int) -> float:
            return _smoothed_rate(
                counts[label], counts[GOOD] + counts[BAD], _PRIOR_ACCURACY
            )

        accuracies = [
            RuleAccuracy(estimate(pos, GOOD), estimate(neg, BAD))
            for pos, neg in zip(good, bad)
        ]
        return LabelModel(
            _smoothed_rate(sum(good[0].values()), sum(pattern_counts.values()), 0.5),
            accuracies,
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute metrics on each full ``text``, apply the rules and combine their votes into a score.

    Returns the ``carry`` columns, the metrics, ``votes`` in rule order, ``quality_probability``,
    ``base_failed`` (too few words, or too many in repeated five-word windows) and ``kept`` (passes
    the base checks and meets ``min_probability``). These overwrite columns with the same names.
    The ``carry`` columns are materialised once, so omit the text unless it is needed.

    Each input row, including duplicates, produces one output row and counts once when fitting. Null
    text is treated as empty: all rules abstain and the base checks fail. The probability threshold
    is inclusive.
    """
    votes = F.array(*[rule.vote() for rule in rules])
    votes_df = materialize_result(
        _compute_text_metrics(docs, carry), "quality-measures"
    ).withColumn("votes", votes)
    probability = LabelModel.fit(votes_df, len(rules)).probability(F.col("votes"))
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = votes_df.withColumns(
        {"quality_probability": probability, "base_failed": failed}
    )
    passes_filter = ~F.col("base_failed") & (
        F.col("quality_probability") >= min_probability
    )
    return unpack_columns(scored.withColumn("kept", passes_filter))

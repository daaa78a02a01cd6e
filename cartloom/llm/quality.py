"""Rule-based quality filtering using a ledger of per-document metrics and failure bitmasks.

Texts are scanned once to compute metrics and set one bit per failed rule. A policy is a mask over
those bits, so evaluating a new policy or ablating a rule never rescans the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    drop_first,
    text_or_empty,
    drop_last,
    with_struct_fields,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Failure predicates over the text metrics. A rule's position determines its bit, and stored
# ledgers depend on it: append new rules at the end, and give a changed rule a new name.
RULES: dict[str, Callable[[DataFrame], Column]] = {
    "too_short": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbol_heavy": lambda m: 10 * m.n_symbols > m.n_words,
    "mostly_repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "stuttering": lambda m: 100 * m.n_stutters > 30 * m.n_words,
    "shouting": lambda m: 2 * m.n_capitals > m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 40 * m.word_chars,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "many_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "under_fifty_words": lambda m: m.n_words < 50,
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must all pass to be kept."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({RULE_BITS[rule] for rule in self.rules})


BASE_POLICY = QualityPolicy("base", 1, ("too_short", "repeated_passages"))
WEB_POLICY = QualityPolicy(
    "web",
    1,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "mostly_repeated_lines",
        "stuttering",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict", 1, (*WEB_POLICY.rules, "many_repeated_lines", "under_fifty_words")
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add text quality metrics and ``failure_bits`` without a shuffle.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points
    - ``n_symbols``, ``n_letters``, ``n_capitals``: character counts by class
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once
    - ``n_stutters``: words identical to the previous word

    Null or empty text has all-zero metrics and fails only the length rules. Long text is not
    truncated. Returns one row per input row, including duplicates, so empty input gives empty
    output. Existing output columns are overwritten; others are preserved, including nulls.
    """
    metrics = with_struct_fields(
        docs,
        evaluate_once(
            extract_words(text_or_empty()),
            lambda w: _compute_text_metrics(text_or_empty(), w),
        ),
    )
    bits = (
        predicate(metrics).cast("bigint") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )
    return metrics.withColumn("failure_bits", reduce(Column.bitwiseOR, bits))


def passes_policy(policy: QualityPolicy) -> Column:
    """Return a predicate that is true for ledger rows that pass the policy."""
    return F.col("failure_bits").bitwiseAND(policy.mask) == 0


def apply_policy(ledger: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Add the ``kept`` flag, with the ``policy`` and ``policy_version`` used to compute it."""
    policy_metadata = {
        "policy": F.lit(policy.name),
        "policy_version": F.lit(policy.version),
    }
    return ledger.withColumns({"kept": passes_policy(policy), **policy_metadata})


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, WEB_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Count failures per policy and rule, and the documents and words recovered without the rule.

    ``always_with`` is the bitmask of other rules failed by every document that fails this one, or
    null if none fails it. The ledger is pre-aggregated by ``failure_bits``.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            *map(
                F.lit, (policy.name, policy.version, rule, policy.mask, RULE_BITS[rule])
            )
        )
        for policy in policies
        for rule in policy.rules
    ]
    keys = ("policy", "policy_version", "rule")
    exploded = bitmask_counts.select(
        "*", F.inline(F.array(*policy_rules)).alias(*keys, "mask", "bit")
    )
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    policy_failures = failure_bits.bitwiseAND(F.col("mask"))
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return exploded.groupBy(*keys).agg(
        sum_if("docs", policy_failures == 0).alias("kept_docs"),
        sum_if("docs", fails_rule).alias("failing_docs"),
        sum_if("docs", policy_failures == rule_bit).alias("regained_docs"),
        sum_if("words", policy_failures == rule_bit).alias("regained_words"),
        F.bit_and(F.when(fails_rule, failure_bits.bitwiseXOR(rule_bit))).alias(
            "always_with"
        ),
    )


def _compute_text_metrics(text: Column, words: Column) -> Column:
    def build_metrics(lines: Column) -> Column:
        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                _window_hashes(words), _count_words_in_repeats
            ),
            "n_lines": F.size(lines),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_letters": word_chars - F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_metrics,
    )


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window, built up from 2-grams to 4-grams to 8-grams."""

    def merge_ngrams(ngrams: Column, width: int) -> Column:
        return evaluate_once(
            ngrams,
            lambda arr: F.zip_with(
                arr, drop_first(arr, width), lambda a, b: F.xxhash64(a, b)
            ),
        )

    return evaluate_once(
        reduce(merge_ngrams, (1, 2, 4), words),
        lambda hashes: drop_last(hashes, WINDOW_WORDS - 1),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    indexed_windows = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    count = evaluate_once(
        evaluate_once(F.sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )

"""Document fingerprinting with weighted MinHash (consistent weighted sampling).

Each document is a bag of lowercased words weighted by count. The probability that two signatures
match at a given position equals the documents' generalised Jaccard similarity: the sum of the
minimum weights divided by the sum of the maximum weights. Sampling follows Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.columns import evaluate_once, text_or_empty, extract_words

NUM_SAMPLES = 32


def term_counts(text: Column) -> Column:
    """Return an array of (term, weight) with the hash and count of each distinct lowercased word."""

    def run_length_encode(sorted_hashes: Column) -> Column:
        def count_runs(run_ends: Column) -> Column:
            def build_term_count(run_end: Column, i: Column) -> Column:
                weight = run_end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(
                    sorted_hashes[run_end].alias("term"), weight.alias("weight")
                )

            return F.transform(run_ends, build_term_count)

        def is_run_end(i: Column) -> Column:
            return ~F.get(sorted_hashes, i).eqNullSafe(F.get(sorted_hashes, i + 1))

        return evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_hashes)), is_run_end),
            count_runs,
        )

    hashes = F.transform(extract_words(F.lower(text)), lambda word: F.xxhash64(word))
    return evaluate_once(F.sort_array(hashes), run_length_encode)


def compute_weighted_minhash(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    terms: Column | None = None,
    num_samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per distinct key, with ``keys`` and a ``signature`` of ``num_samples`` integers.

    ``terms`` overrides the default word counts of ``text`` with an array of (term, weight), where
    terms are 64-bit integers. Terms with a null or non-positive weight are skipped. Documents with
    no terms share the same signature. Rows with the same key, including null, form one document
    using each term's maximum weight, so duplicates have no effect. Other columns are ignored.

    Text is never truncated, and empty input gives empty output. Map-side aggregation reduces each
    document's terms to its minima, so only signatures are shuffled.
    """
    terms = term_counts(text_or_empty()) if terms is None else terms
    terms_df = docs.select(F.struct(*keys), F.inline_outer(terms)).toDF(
        "key", "term", "weight"
    )
    group_cols = [F.col("key")[key].alias(f"key_{i}") for i, key in enumerate(keys)]
    minhashes_sql = ", ".join(
        f"hash(min({_build_sample_sql(i, seed)}))" for i in range(num_samples)
    )
    return (
        terms_df.groupBy(*group_cols)
        .agg(F.expr(f"array({minhashes_sql})"))
        .toDF(*keys, "signature")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching signature positions."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per element."""
    hex_values = F.transform(
        signature, lambda n: F.lpad(F.hex(n.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.concat_ws("", hex_values))


def _build_sample_sql(sample_index: int, seed: int) -> str:
    """Build SQL for a term's score in one sample. The minimum identifies the sampled term and step.

    With r and c drawn from Gamma(2, 1) and b uniform, the step is t = floor(ln(weight) / r + b) and
    the score is c / exp(r (t - b + 1)). Setting r = -ln(u1 u2), b = -ln(u1) / r and c = -ln(u3 u4)
    gives the same distributions and simplifies the score to c u2 (u1 u2)^t. The common cases t = 0
    and t = 1 can then be detected without computing a logarithm.
    """
    u1, u2, u3, u4 = (
        _build_uniform_sql(f"{seed}/{sample_index}/{draw}") for draw in range(4)
    )
    decay = f"({u1} * {u2})"
    return f"""
        -ln({u3} * {u4}) * {u2} * CASE
            WHEN weight = 1 OR weight > 1 AND weight * {u2} < 1 THEN 1D
            WHEN weight > 1 AND weight * {u2} * {decay} < 1 THEN {decay}
            WHEN weight > 0 THEN pow({decay}, floor(ln({u1} / weight) / ln({decay})))
        END"""


def _build_uniform_sql(salt_key: str) -> str:
    """Build SQL for a uniform value in (0, 1) that depends only on the term and ``salt_key``."""
    salt = int.from_bytes(hashlib.sha256(salt_key.encode()).digest()[:7])
    return f"((shiftrightunsigned(xxhash64(term ^ {salt}L), 12) + 0.5D) * {2.0**-52}D)"

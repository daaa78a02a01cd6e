"""Mixing sources by temperature.

A source's weight is its share of the tokens raised to an exponent, normalised. Exponent 1 leaves
the mix as it is and 0 weighs all sources alike. Both the mix's entropy and the repetition of the
smallest source rise as the exponent falls, so bisection finds the one that meets a target.

Each source is cut into blocks, which every epoch reads in a new order until the source's part of
the budget is spent. The plan needs only the point at which that happens, one row per source, so
applying it is a lookup and a comparison per document.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cartloom.errors import BadInput
from cartloom.llm.columns import (
    evaluate_once,
    text_or_empty,
    make_unique_column_name,
    extract_words,
)
from cartloom.operators.joins import join_null_safe
from cartloom.session import ScratchSpace, materialize
from cartloom.sources.literals import literal_array

# One job evaluates all the midpoints that this many steps of bisection could ask for.
_SEARCH_STEPS_PER_JOB = 8
_NUM_SEARCH_JOBS = 3


@dataclass(frozen=True)
class MixTarget:
    """The mix is flattened until it reaches ``entropy_bits`` or a source reaches ``max_epochs``.

    Without ``entropy_bits``, the target lies the fraction ``flatten`` of the way from the natural
    mix's entropy to that of equal weights. ``budget`` is in tokens, by default the corpus's own.
    """

    entropy_bits: float | None = None
    flatten: float = 0.8
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0


def word_count() -> Column:
    """The default measure of a document's tokens: the words of its text."""
    return F.size(extract_words(text_or_empty())).cast("bigint")


def plan_mix(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """One row per ``source``: its size, ``weight``, ``quota`` of tokens and number of ``epochs``.

    The other columns say where its last epoch stops. ``tokens`` may give true token counts, of
    which null and negative ones count as 0. A null source is a source like any other. One without
    tokens has weight 0 and is read once, which costs nothing.
    """
    size = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    seed = F.lit(target.seed)
    with ScratchSpace(docs.sparkSession) as scratch:
        ledger = scratch.materialize(
            docs.select("source", _doc_key(seed).alias("doc_key"), size.alias("tokens"))
        )
        sources = scratch.materialize(
            ledger.groupBy("source").agg(
                F.count("*").alias("n_docs"), F.sum("tokens").alias("n_tokens")
            )
        )
        plan = _with_quotas(sources, target).withColumns(
            {"n_blocks": F.ceil(F.sqrt("n_docs")), "seed": seed}
        )
        return materialize(
            join_null_safe(plan, _find_source_cutoffs(ledger, plan), ["source"], "left")
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents once for each time that the plan reads them; some are not read at all.

    ``epoch`` counts a document's readings from 0 and ``source_weight`` is its source's weight.
    Sorting by ``progress``, which runs from 0 to 1 for every source, gives the order for training:
    block by block, with the sources interleaved. A source meets its quota to within half a
    document, where rows equal in id and text count as one and are read together. A source that
    the plan does not know is not read. Null and empty texts are read with their blocks, at no cost.
    No rows give none. Columns named like the results are replaced, and all others pass through.
    """
    name = make_unique_column_name(docs, "_plan")
    own = F.col(name)
    planned = docs.join(
        plan.select(F.struct("*").alias(name)),
        F.col("source").eqNullSafe(own["source"]),
    )
    doc_key = _doc_key(own["seed"])
    full = own["full_epochs"]
    turn = _block_read_order(doc_key, own, full)
    stop = own["stop_key"]
    within_block = (doc_key < stop) | ((doc_key == stop) & own["stop_is_read"])
    once_more = (turn < own["stop_turn"]) | ((turn == own["stop_turn"]) & within_block)
    readings = full + F.coalesce(once_more.cast("bigint"), F.lit(0))

    epochs = evaluate_once(
        readings, lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1))
    )
    epoch = F.col("epoch")
    span = full + F.coalesce(own["stop_turn"], F.lit(0.0))
    progress = (epoch + _block_read_order(doc_key, own, epoch)) / span
    return (
        planned.withColumn("epoch", F.explode(epochs))
        .withColumns({"progress": progress, "source_weight": own["weight"]})
        .drop(name)
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Plan the mix of these documents and apply it; see ``plan_mix`` and ``apply_mix``."""
    return apply_mix(docs, plan_mix(docs, target, tokens))


def _doc_key(seed: Column) -> Column:
    return F.xxhash64(seed, F.col("doc_id").cast("string"), text_or_empty())


def _block_read_order(doc_key: Column, plan: Column, epoch: Column) -> Column:
    """When in an epoch, between 0 and 1, the document's block is read."""
    hashed = F.xxhash64(
        plan["seed"], plan["source"], epoch, F.pmod(doc_key, plan["n_blocks"])
    )
    return (F.shiftrightunsigned(hashed, 12) + 0.5) / 2.0**52


def _with_quotas(sources: DataFrame, target: MixTarget) -> DataFrame:
    size = F.col("n_tokens")
    exponent, total, budget = _search_exponent(sources.filter(size > 0), target)
    weight = F.when(size > 0, F.pow(size, exponent) / total).otherwise(0.0)
    quota = F.round(weight * budget).cast("bigint")
    epochs = F.when(size > 0, quota / size).otherwise(1.0)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "quota": quota,
            "epochs": epochs,
            "full_epochs": F.floor(epochs),
        }
    )


def _search_exponent(
    sources: DataFrame, target: MixTarget
) -> tuple[float, float, float]:
    """The least exponent that overshoots no target, the sizes' summed powers, and the budget."""
    trials = _evaluate_exponents(sources, 0.0, 1.0)
    if not trials:
        return 1.0, 1.0, 0.0
    flat, natural = trials[0], trials[-1]
    budget = natural.total if target.budget is None else target.budget
    if not 0 <= budget <= target.max_epochs * natural.total:
        raise BadInput(
            f"{natural.total:.0f} tokens cannot fill a budget of {budget:.0f}"
        )
    wanted = target.entropy_bits
    if wanted is None:
        wanted = natural.entropy + target.flatten * (flat.entropy - natural.entropy)

    def is_allowed(trial: Row) -> bool:
        epochs = budget * trial.smallest ** (trial.exponent - 1) / trial.total
        return trial.entropy <= wanted + 1e-12 and epochs <= target.max_epochs

    for jobs_left in reversed(range(_NUM_SEARCH_JOBS)):
        at = bisect_left(trials, True, hi=len(trials) - 1, key=is_allowed)
        if at == 0 or not jobs_left:
            return trials[at].exponent, trials[at].total, budget
        trials = _evaluate_exponents(
            sources, trials[at - 1].exponent, trials[at].exponent
        )


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Row]:
    """The mix at evenly spaced exponents. However many sources there are, none is collected."""
    size = F.col("n_tokens")
    exponent = F.col("exponent")
    steps = 2**_SEARCH_STEPS_PER_JOB
    spaced = literal_array(
        (low + (high - low) * n / steps for n in range(steps + 1)), "double"
    )
    power = F.pow(size, exponent)
    nats = F.ln(F.sum(power)) - F.sum(power * F.ln(power)) / F.sum(power)
    trials = (
        sources.select(size, F.explode(spaced).alias("exponent"))
        .groupBy(exponent)
        .agg(
            F.sum(power).alias("total"),
            (nats / math.log(2)).alias("entropy"),
            F.min(size).alias("smallest"),
        )
    )
    return sorted(trials.collect())


def _find_source_cutoffs(ledger: DataFrame, plan: DataFrame) -> DataFrame:
    """Where each source's quota runs out: first the block, then the document in that block.

    A source of n documents has about sqrt(n) blocks of that many documents, so neither running
    total is long, whatever share of the corpus the source holds.
    """
    left = F.col("quota") - F.col("full_epochs") * F.col("n_tokens")
    unfinished = plan.select("source", left.alias("left"), F.struct("*").alias("plan"))
    turn = _block_read_order(F.col("doc_key"), F.col("plan"), F.col("plan.full_epochs"))
    turns = join_null_safe(ledger, unfinished.filter(F.col("left") > 0), ["source"])
    turns = turns.withColumn("turn", turn)

    last_block = materialize(_find_quota_boundary(turns, ["turn"]).drop("tokens"))
    in_last_block = join_null_safe(turns.drop("left"), last_block, ["source", "turn"])
    return _find_quota_boundary(in_last_block, ["turn", "doc_key"]).select(
        "source",
        F.col("turn").alias("stop_turn"),
        F.col("doc_key").alias("stop_key"),
        (2 * F.col("left") >= F.col("tokens")).alias("stop_is_read"),
    )


def _find_quota_boundary(rows: DataFrame, order: list[str]) -> DataFrame:
    """The unit at which each source's ``left`` tokens run out, and how many are left for it."""
    units = rows.groupBy("source", "left", *order).agg(F.sum("tokens").alias("tokens"))
    spent = F.sum("tokens").over(Window.partitionBy("source").orderBy(*order)) - F.col(
        "tokens"
    )
    reached = units.withColumn("left", F.col("left") - spent)
    return reached.filter(F.col("left").between(0, F.col("tokens") - 1))

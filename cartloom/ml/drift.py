"""Feature drift detection between current users and those the model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.ml.model import LABEL_COLUMN, NUMERIC_FEATURES
from cartloom.operators.joins import union_by_name

# By the usual rule of thumb, a population stability index above this indicates drift.
DRIFT_THRESHOLD = 0.1


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each feature and the label between two tables.

    PSI is the sum over bins of (current share - baseline share) * ln(current share / baseline share).
    Every observed bin is smoothed by adding 0.5 to its count in both tables, so no share is zero.
    Shares sum to 1, so counts can replace them inside the logarithm, which avoids joining each bin
    to its table's total.
    """
    bins = {name: _log2_bin(F.col(name)) for name in NUMERIC_FEATURES}
    bins |= {name: F.col(name) for name in ("city", LABEL_COLUMN)}
    feature_bins = F.explode(
        F.map_from_arrays(F.lit(list(bins)), F.array(*bins.values()))
    )
    binned = union_by_name(
        features.select(
            feature_bins.alias("feature", "bin"), F.lit(is_current).alias("is_current")
        )
        for features, is_current in ((baseline, False), (current, True))
    )
    bin_counts = binned.groupBy("feature", "bin").agg(
        F.count_if(~F.col("is_current")).alias("earlier"),
        F.count_if("is_current").alias("current"),
    )
    n_baseline = F.col("earlier") + 0.5
    n_current = F.col("current") + 0.5
    log_ratio = F.log(n_current / n_baseline)
    psi = F.sum(n_current * log_ratio) / F.sum(n_current) - F.sum(
        n_baseline * log_ratio
    ) / F.sum(n_baseline)
    return bin_counts.groupBy("feature").agg(
        F.sum("earlier").alias("earlier_users"),
        F.sum("current").alias("current_users"),
        psi.alias("stability_index"),
        (psi > DRIFT_THRESHOLD).alias("has_drifted"),
    )


def _log2_bin(value: Column) -> Column:
    """Bin a value as under 1, 1 to 2, 2 to 4 and so on. Fixed edges keep weeks comparable."""
    bit_length = F.length(F.bin(F.floor(value)))
    return F.when(value < 1, 0).otherwise(bit_length).cast("string")

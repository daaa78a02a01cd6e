"""Data quality checks. Each returns the rows that violate a rule; an empty result is a pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions import money
from cartloom.operators.joins import (
    semi_join,
    join_null_safe,
    join_dimension,
    union_by_name,
)
from cartloom.operators.loads import LandedTables, union_entities
from cartloom.operators.ranking import first_row_per_key
from cartloom.sources.literals import create_literal_df
from cartloom.tables import (
    ORDER_ITEMS,
    REVENUE_BY_CATEGORY,
    STG_CARTS,
    USER_FEATURES,
    USER_PURCHASE_SUMMARY,
    Table,
)

TableReader = Callable[[Table], DataFrame]

# Columns that identify a failing row, mapped to their data types.
ROW_ID_COLUMNS = {
    "cart_id": "bigint",
    "product_id": "bigint",
    "user_id": "bigint",
    "category": "string",
}

_FLOAT_TYPES = ("double", "float")


@dataclass(frozen=True)
class Check:
    """A named check on a column, defined by a function that returns a table's failing rows.

    The function also receives the tables in ``also_reads``. ``severity`` is the status on failure.
    """

    table: Table
    column: str
    name: str
    failing_rows: Callable[..., DataFrame]
    also_reads: tuple[Table, ...] = ()
    severity: str = "fail"

    def labels(self) -> list[Column]:
        """Return literal columns that identify this check in the results."""
        return [
            F.lit(self.table.name).alias("table_name"),
            F.lit(self.column).alias("column_name"),
            F.lit(self.name).alias("check_name"),
            F.lit(self.severity).alias("severity"),
        ]


def not_null(table: Table, column: str) -> Check:
    """Build a check that the column contains no nulls."""
    return Check(
        table, column, "not_null", lambda df: df.filter(F.col(column).isNull())
    )


def unique(table: Table, *columns: str) -> Check:
    """Build a check that the columns form a unique key, ignoring keys that contain a null."""
    return Check(
        table, ", ".join(columns), "unique", lambda df: find_duplicates(df, columns)
    )


def satisfies(table: Table, column: str, name: str, condition: str) -> Check:
    """Build a check that a SQL condition is never false. Nulls are left to ``not_null``."""
    return Check(table, column, name, lambda df: df.filter(~F.expr(condition)))


def foreign_key(table: Table, column: str, parent: Table) -> Check:
    """Build a check that every non-null value exists in the parent's column of the same name."""

    def find_orphans(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return join_dimension(
            child_df.dropna(subset=column),
            parent_df.select(column),
            column,
            "left_anti",
        )

    return Check(table, column, "relationship", find_orphans, (parent,))


def find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicated combinations of non-null values, with their count in ``copies``."""
    counts_df = (
        df.dropna(subset=columns).groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    return counts_df.filter(F.col("copies") > 1)


def find_duplicate_ids_per_file_load(landed: LandedTables) -> DataFrame:
    """Return ids duplicated within a single load of a file, whose latest version is ambiguous."""
    ids_df = union_entities(
        landed,
        lambda df: df.select(
            "source_file", "loaded_at", F.col("id").alias("record_id")
        ),
    )
    return find_duplicates(ids_df, ids_df.columns)


def carts_with_several_users(cart_lines: DataFrame) -> DataFrame:
    """Return the carts whose lines reference more than one user."""
    counts_df = cart_lines.groupBy("cart_id").agg(
        F.count_distinct("user_id").alias("user_count")
    )
    return counts_df.filter(F.col("user_count") > 1)


def find_orphaned_ids(
    cart_lines: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ids in cart lines that are missing from a parent table, with line and cart counts.

    ``parents`` maps each foreign key column to a table with an ``id`` column. Lines are aggregated
    to one row per id before the join, so hot keys cause no skew.
    """
    foreign_keys = F.create_map(
        *[expr for name in parents for expr in (F.lit(name), F.col(name))]
    )
    referenced_ids_df = (
        cart_lines.select(
            "cart_id", F.explode(foreign_keys).alias("column_name", "missing_id")
        )
        .dropna(subset="missing_id")
        .groupBy("column_name", "missing_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("cart_id").alias("cart_count"),
        )
    )
    parent_ids_df = union_by_name(
        parent_df.select(
            F.lit(name).alias("column_name"), F.col("id").alias("missing_id")
        )
        for name, parent_df in parents.items()
    )
    return referenced_ids_df.join(
        parent_ids_df.distinct(), ["column_name", "missing_id"], "left_anti"
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return values that differ from a more common one only in case, padding or Unicode form.

    Reports treat each variant as a separate category or city.
    """
    spellings_df = (
        df.groupBy(F.col(column).alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("word", F.collate(F.trim("spelling"), "UNICODE_CI"))
    )
    most_common_df = first_row_per_key(
        spellings_df, ["word"], [F.desc("row_count"), F.asc("spelling")]
    )
    return (
        spellings_df.join(
            most_common_df.toDF("usual_spelling", "usual_row_count", "word"), "word"
        )
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select(F.lit(column).alias("column_name"), "*")
        .drop("word")
    )


def run_checks(read_table: TableReader, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its failure count, computed in a single Spark action.

    All not-null checks on a table share one scan.
    """
    checks = list(checks)
    results = [
        check.failing_rows(*map(read_table, (check.table, *check.also_reads))).agg(
            *check.labels(), F.count("*").alias("failures")
        )
        for check in checks
        if check.name != "not_null"
    ]
    for table, table_checks in _group_not_null_checks(checks).items():
        null_counts = [
            F.struct(
                *check.labels(),
                F.count_if(F.col(check.column).isNull()).alias("failures"),
            )
            for check in table_checks
        ]
        results.append(
            read_table(table)
            .agg(F.array(*null_counts).alias("all"))
            .select(F.inline("all"))
        )
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return union_by_name(results).withColumn("status", status).drop("severity")


def find_rows_with_nulls(read_table: TableReader, checks: Iterable[Check]) -> DataFrame:
    """Return the id columns of each row that fails a not-null check, once per failed check."""
    failure_dfs = []
    for table, table_checks in _group_not_null_checks(checks).items():
        df, columns = read_table(table), [check.column for check in table_checks]
        null_columns = F.array(*[F.when(F.col(c).isNull(), c) for c in columns])
        id_columns = [
            F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name)
            for name, dtype in ROW_ID_COLUMNS.items()
        ]
        failure_dfs.append(
            df.filter(" OR ".join(f"`{c}` IS NULL" for c in columns)).select(
                F.lit(table.name).alias("table_name"),
                F.explode(F.array_compact(null_columns)).alias("column_name"),
                *id_columns,
            )
        )
    return union_by_name(failure_dfs)


def _group_not_null_checks(checks: Iterable[Check]) -> dict[Table, list[Check]]:
    checks_by_table: dict[Table, list[Check]] = {}
    for check in checks:
        if check.name == "not_null":
            checks_by_table.setdefault(check.table, []).append(check)
    return checks_by_table


def compare_rows(
    expected_df: DataFrame,
    actual_df: DataFrame,
    columns: Sequence[str] | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two DataFrames.

    Only ``columns`` are compared, by default those of ``expected_df``. The comparison is null-safe.
    With a ``tolerance``, a missing row matches an extra row if all their doubles are within it.
    """
    columns = list(columns or expected_df.columns)
    is_expected = F.col("_expected")
    combined_df = union_by_name(
        df.select(*columns, F.lit(flag).alias("_expected"))
        for df, flag in ((expected_df, True), (actual_df, False))
    )
    counts_df = combined_df.groupBy(*columns).agg(
        F.count_if(is_expected).alias("expected_rows"),
        F.count_if(~is_expected).alias("actual_rows"),
    )
    diff_df = counts_df.filter(F.col("expected_rows") != F.col("actual_rows"))
    float_columns = [name for name, dtype in diff_df.dtypes if dtype in _FLOAT_TYPES]
    return (
        _filter_beyond_tolerance(diff_df, float_columns, tolerance)
        if tolerance and float_columns
        else diff_df
    )


def _filter_beyond_tolerance(
    diff_df: DataFrame, float_columns: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the differences that remain after dropping pairs that match within the tolerance.

    Among rows that are equal in all other columns, missing and extra rows are paired in the sort
    order of ``float_columns``.
    """
    columns = diff_df.columns[:-2]
    exact_columns = [name for name in columns if name not in float_columns]
    count_diff = F.col("actual_rows") - F.col("expected_rows")
    exploded_df = diff_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.abs(count_diff)))
    )
    pair_index = F.row_number().over(
        Window.partitionBy(*exact_columns, count_diff > 0).orderBy(*float_columns)
    )
    pairs_df = (
        exploded_df.withColumn("_turn", pair_index)
        .groupBy(*exact_columns, "_turn")
        .agg(F.collect_list(F.struct(*columns)).alias("_pair"))
    )
    left, right = F.get("_pair", 0), F.get("_pair", 1)
    within_tolerance = (
        _is_within_tolerance(left[name], right[name], tolerance)
        for name in float_columns
    )
    unmatched_df = pairs_df.filter(~reduce(and_, within_tolerance, right.isNotNull()))
    return semi_join(diff_df, unmatched_df.select(F.inline("_pair")))


def compare_columns(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Count the matched, added, removed and differing rows for each non-key column.

    Rows are matched by a null-safe join on ``keys``. Doubles are compared with absolute tolerance.
    """
    value_types = dict(new_df.drop(*keys).dtypes)
    dfs_by_side = {"_old": old_df, "_new": new_df}
    sides = [
        df.select(*keys, F.struct(*value_types).alias(side))
        for side, df in dfs_by_side.items()
    ]
    old_row, new_row = F.col("_old"), F.col("_new")
    is_matched = old_row.isNotNull() & new_row.isNotNull()

    def build_diff_counts(name: str) -> Column:
        is_identical = old_row[name].eqNullSafe(new_row[name])
        is_equal = (
            _is_within_tolerance(old_row[name], new_row[name], tolerance)
            if value_types[name] in _FLOAT_TYPES
            else is_identical
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_matched).alias("matched_rows"),
            F.count_if(old_row.isNull()).alias("added_rows"),
            F.count_if(new_row.isNull()).alias("removed_rows"),
            F.count_if(is_matched & ~is_equal).alias("differing_rows"),
        )

    totals_df = join_null_safe(*sides, keys, "full").agg(
        F.array(*map(build_diff_counts, value_types)).alias("all")
    )
    return totals_df.select(F.inline("all"))


def _is_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    return left.eqNullSafe(right) | F.coalesce(
        F.abs(left - right) <= tolerance, F.lit(False)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once.

    Values are shuffled as narrow (column index, value) pairs after map-side aggregation.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        # Adding zero normalizes -0.0 to 0.0; they would otherwise differ as strings.
        values = [
            (F.col(name) + 0.0 if dtype == "double" else F.col(name)).cast("string")
            for name, dtype in df.dtypes
        ]
        exploded_df = df.select(
            F.posexplode(F.array(*values)).alias("position", "value")
        )
        unpivoted_dfs.append(
            exploded_df.select(
                (F.col("position") + len(column_metadata)).alias("id"), "value"
            )
        )
        column_metadata += [
            (i, table_name, c) for i, c in enumerate(df.columns, len(column_metadata))
        ]
    profile_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("id", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    schema = "id int, table_name string, column_name string"
    metadata_df = create_literal_df(profile_df.sparkSession, schema, column_metadata)
    return metadata_df.join(profile_df, "id", "left").drop("id").fillna(0)


def exact_sum(column: str) -> Column:
    """Sum a column of dollar values without floating-point drift or rounding.

    Values too large for exact amounts have no cent precision to lose and are summed as doubles.
    """
    in_range = F.abs(column) < money.MAX_DOLLARS
    exact_total = money.to_dollars(
        F.sum(money.to_amount(F.when(in_range, F.col(column)).when(~in_range, 0.0)))
    )
    return exact_total + F.zeroifnull(F.sum(F.when(~in_range, F.col(column))))


def reconcile_revenue(cart_records: DataFrame, read_table: TableReader) -> DataFrame:
    """Return one row that reconciles line counts and revenue across layers, from landing onward."""
    layer_metrics_df = union_by_name(
        [
            cart_records.agg(
                F.coalesce(F.sum(F.array_size("products")), F.lit(0)).alias(
                    "landed_lines"
                )
            ),
            read_table(STG_CARTS).agg(F.count("*").alias("staged_lines")),
            read_table(ORDER_ITEMS).agg(
                F.count("*").alias("order_lines"),
                F.count_if(F.col("revenue").isNull()).alias("unpriced_lines"),
                money.to_dollars(F.sum(money.line_amount())).alias("line_revenue"),
            ),
            read_table(REVENUE_BY_CATEGORY).agg(
                exact_sum("total_revenue").alias("category_revenue")
            ),
            read_table(USER_PURCHASE_SUMMARY).agg(
                exact_sum("total_spend").alias("user_spend")
            ),
            read_table(USER_FEATURES).agg(
                exact_sum("total_spend").alias("feature_spend")
            ),
        ]
    )
    summary_df = layer_metrics_df.agg(
        *[F.max(name).alias(name) for name in layer_metrics_df.columns]
    )
    dropped_lines = (F.col("staged_lines") - F.col("order_lines")).alias(
        "dropped_lines"
    )
    return summary_df.select(
        *summary_df.columns[:3], dropped_lines, *summary_df.columns[3:]
    )

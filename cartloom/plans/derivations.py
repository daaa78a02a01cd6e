"""Derived tables, built in full or updated incrementally from their inputs' change sets.

Each derived table records the input revisions it was built from. This lineage alone determines
whether it is up to date, can apply its inputs' latest change sets, or needs a full rebuild, so a
job interrupted between two tables can be resumed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators import business, categories, customers, line_totals
from cartloom.operators.changes import (
    AFTER,
    BEFORE,
    compute_additive_changes,
    changes_to_pairs,
    compute_changes,
    affects_columns,
    pairs_to_changes,
    to_signed_rows,
)
from cartloom.operators.joins import union_by_name
from cartloom.session import ScratchSpace
from cartloom.sources.warehouse import Warehouse
from cartloom.tables import (
    LINE_TOTALS,
    ORDER_ITEMS,
    REVENUE_BY_CATEGORY,
    STG_CARTS,
    STG_PRODUCTS,
    STG_USERS,
    USER_FEATURES,
    USER_PURCHASE_SUMMARY,
    Table,
)

ChangeSets = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Derivation:
    """Definition of how a table is computed from its inputs.

    ``build`` takes the input DataFrames. ``update`` takes the change sets of the modified inputs
    and returns the table's change set. If it is omitted, the affected keys are recomputed, which is
    correct as long as each row depends only on input rows with the same key. ``edition`` versions
    any other dependency, such as a model; changing it forces a full rebuild.
    """

    table: Table
    inputs: tuple[Table, ...]
    build: Callable[..., DataFrame]
    update: Callable[[Warehouse, ChangeSets, ScratchSpace], DataFrame] | None = None
    edition: str = ""

    def rebuild(self, warehouse: Warehouse) -> None:
        """Rebuild the table from its stored inputs, reusing the first input's range boundaries."""
        df = self.build(*map(warehouse.read, self.inputs))
        range_starts = (
            warehouse.range_starts(self.inputs[0]) if self.table.sorted_by else None
        )
        warehouse.replace(self.table, df, self._stamp(warehouse), range_starts)

    def catch_up(self, warehouse: Warehouse) -> None:
        """Refresh a stale table incrementally when safe, falling back to a full rebuild."""
        stored_lineage = warehouse.built_from(self.table)
        current_lineage = self._stamp(warehouse)
        if stored_lineage == current_lineage or not all(
            map(warehouse.exists, self.inputs)
        ):
            return
        if (
            stored_lineage.keys() != current_lineage.keys()
            or stored_lineage["edition"] != self.edition
        ):
            return self.rebuild(warehouse)
        changes = {
            table: warehouse.changes_since(table, stored_lineage[str(table)])
            for table in self.inputs
            if stored_lineage[str(table)] != current_lineage[str(table)]
        }
        if any(change_set is None for change_set in changes.values()):
            return self.rebuild(warehouse)
        update = self.update or self._build_touched_keys
        with ScratchSpace(warehouse.spark) as scratch:
            warehouse.merge(
                self.table, update(warehouse, changes, scratch), current_lineage
            )

    def _stamp(self, warehouse: Warehouse) -> dict:
        revisions = {str(table): warehouse.revision(table) for table in self.inputs}
        return {"edition": self.edition, **revisions}

    def _build_touched_keys(
        self, warehouse: Warehouse, changes: ChangeSets, _: ScratchSpace
    ) -> DataFrame:
        keys = self.table.keys
        changed_keys = union_by_name(
            to_signed_rows(change_set).select(*keys) for change_set in changes.values()
        )
        distinct_keys = changed_keys.distinct()
        recomputed = self.build(
            *(warehouse.read(table, only=distinct_keys) for table in self.inputs)
        )
        return compute_changes(
            warehouse.read(self.table, only=distinct_keys), recomputed, keys
        )


def _compute_order_item_changes(
    warehouse: Warehouse, changes: ChangeSets, _: ScratchSpace
) -> DataFrame:
    """Price the before and after images of affected lines without reading the fact table.

    This covers changed cart lines, plus all lines whose product is new or has a changed title,
    price or category. Only product changes require a scan of the staged lines.
    """

    def read_pairs(
        table: Table, columns: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        unchanged = warehouse.read(
            table, only=only, without_last_merge=table in changes
        )
        unchanged_pairs = unchanged.select(
            *table.keys, *(F.struct(*columns).alias(side) for side in (BEFORE, AFTER))
        )
        changed_pairs = (
            [changes_to_pairs(changes[table], table.keys, columns)]
            if table in changes
            else []
        )
        return union_by_name([unchanged_pairs, *changed_pairs])

    if STG_PRODUCTS in changes:
        changed_products = changes[STG_PRODUCTS].filter(
            affects_columns(business.PRODUCT_COLUMNS)
        )
        line_pairs = read_pairs(
            STG_CARTS,
            business.CART_LINE_COLUMNS,
            only=changed_products.select("product_id"),
        )
    else:
        line_pairs = changes_to_pairs(
            changes[STG_CARTS], STG_CARTS.keys, business.CART_LINE_COLUMNS
        )
    product_pairs = read_pairs(STG_PRODUCTS, business.PRODUCT_COLUMNS)
    return pairs_to_changes(
        business.build_order_item_pairs(line_pairs, product_pairs), ORDER_ITEMS.keys
    )


def _compute_line_total_changes(
    warehouse: Warehouse, changes: ChangeSets, scratch: ScratchSpace
) -> DataFrame:
    """Compute changes to the line totals shared by the user and category aggregates.

    The fact table is read only for carts with a line that was inserted, deleted or reassigned to
    another user or category; price and quantity updates need no lookup. The cart IDs are
    materialized once and used for both range pruning and row filtering.
    """
    grouping_changes = changes[ORDER_ITEMS].filter(
        affects_columns(["user_id", "category"])
    )
    cart_ids = scratch.materialize(grouping_changes.select("cart_id").distinct())
    affected_cart_lines = warehouse.read(ORDER_ITEMS, only=cart_ids)
    deltas = scratch.materialize(
        line_totals.compute_deltas(
            to_signed_rows(changes[ORDER_ITEMS]), affected_cart_lines
        )
    )
    stored = warehouse.read(LINE_TOTALS, only=deltas.select(*LINE_TOTALS.keys))
    return compute_additive_changes(stored, deltas, LINE_TOTALS.keys, "count")


def _build_summary_from_totals(totals: DataFrame, users: DataFrame) -> DataFrame:
    return customers.with_names(customers.aggregate_user_totals(totals), users)


def _build_category_revenue_from_totals(totals: DataFrame) -> DataFrame:
    return categories.compute_category_metrics(
        categories.update_category_totals(totals.withColumn("sign", F.lit(1)))
    )


def _compute_category_changes(
    warehouse: Warehouse, changes: ChangeSets, _: ScratchSpace
) -> DataFrame:
    stored = warehouse.read(REVENUE_BY_CATEGORY, bookkeeping=True)
    previous_totals = stored.select("category", "totals.*")
    totals = categories.update_category_totals(
        to_signed_rows(changes[LINE_TOTALS]), previous_totals
    )
    return compute_changes(
        stored, categories.compute_category_metrics(totals), REVENUE_BY_CATEGORY.keys
    )


def _build_category_revenue_from_lines(lines: DataFrame) -> DataFrame:
    return categories.compute_category_metrics(categories.totals(lines))


_ORDER_ITEMS_DERIVATION = Derivation(
    ORDER_ITEMS,
    (STG_CARTS, STG_PRODUCTS),
    business.order_items,
    _compute_order_item_changes,
)
_USER_FEATURES_DERIVATION = Derivation(
    USER_FEATURES, (USER_PURCHASE_SUMMARY, STG_USERS), business.user_features
)

DERIVATIONS = (
    _ORDER_ITEMS_DERIVATION,
    Derivation(
        LINE_TOTALS, (ORDER_ITEMS,), line_totals.of_lines, _compute_line_total_changes
    ),
    Derivation(
        USER_PURCHASE_SUMMARY, (LINE_TOTALS, STG_USERS), _build_summary_from_totals
    ),
    Derivation(
        REVENUE_BY_CATEGORY,
        (LINE_TOTALS,),
        _build_category_revenue_from_totals,
        _compute_category_changes,
    ),
    _USER_FEATURES_DERIVATION,
)

# Same output for one-off builds, skipping the line totals that only incremental updates need.
ONE_OFF_DERIVATIONS = (
    _ORDER_ITEMS_DERIVATION,
    Derivation(
        USER_PURCHASE_SUMMARY, (ORDER_ITEMS, STG_USERS), customers.user_purchase_summary
    ),
    Derivation(REVENUE_BY_CATEGORY, (ORDER_ITEMS,), _build_category_revenue_from_lines),
    _USER_FEATURES_DERIVATION,
)


def resolve_derivations(*targets: Table) -> list[Derivation]:
    """Return the derivations required to build the target tables, in dependency order."""
    required_tables = set(targets)
    for derivation in reversed(DERIVATIONS):
        if derivation.table in required_tables:
            required_tables.update(derivation.inputs)
    return [
        derivation for derivation in DERIVATIONS if derivation.table in required_tables
    ]

"""Warehouse table definitions: layers, names and keys."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``keys`` identify a row using null-safe equality. ``bookkeeping`` lists metadata columns that
    are stored for incremental merges and hidden from normal reads. ``sorted_by`` names a key that
    increases over time; rows are clustered by it, so a batch reads only its own key range.
    Tables that are not updated incrementally are sorted by ``grouped_by`` first. Adjacent rows then
    share those values, which improves compression in the data files and in downstream shuffles.
    """

    layer: str
    name: str
    keys: tuple[str, ...]
    bookkeeping: tuple[str, ...] = ()
    sorted_by: str | None = None
    grouped_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


STG_PRODUCTS = Table("staging", "stg_products", ("product_id",), ("source_file",))
STG_USERS = Table("staging", "stg_users", ("user_id",), ("source_file",))
STG_CARTS = Table(
    "staging", "stg_carts", ("cart_id", "product_id"), ("source_file",), "cart_id"
)

ORDER_ITEMS = Table(
    "business",
    "order_items",
    ("cart_id", "product_id"),
    sorted_by="cart_id",
    grouped_by=("category", "unit_price"),
)
USER_PURCHASE_SUMMARY = Table("business", "user_purchase_summary", ("user_id",))
REVENUE_BY_CATEGORY = Table(
    "business", "revenue_by_category", ("category",), ("totals",)
)
# Intermediate aggregates of the order lines, used to update the two tables above incrementally.
LINE_TOTALS = Table(
    "business",
    "line_totals",
    ("kind", "user_id", "category", "product_id", "cart_date"),
)
# Sketches of the distinct users and carts per day.
DAILY_CATEGORY_REACH = Table(
    "business", "daily_category_reach", ("category", "cart_date")
)

USER_FEATURES = Table("ml", "user_features", ("user_id",))
USER_INTEREST_PREDICTIONS = Table("ml", "user_interest_predictions", ("user_id",))

FAILED_RESPONSES = Table("intake", "failed_responses", ("response_id",))
QUARANTINED_FILES = Table("intake", "quarantined_files", ("file_name",))
ACCEPTED_FILES = Table("intake", "accepted_files", ("file_name",))
FILES_TO_ARCHIVE = Table("intake", "files_to_archive", ("entity", "source_file"))

CHECK_RESULTS = Table(
    "monitoring", "check_results", ("table_name", "column_name", "check_name")
)
INCIDENTS = Table("monitoring", "incidents", ("monitor", "subject", "first_day"))
# Tables maintained by the daily job's monitors. Volumes with a null run_started_at predate the job.
PULL_VOLUMES = Table(
    "monitoring", "pull_volumes", ("entity", "pull_day", "run_started_at")
)
LOST_PAGES = Table("monitoring", "lost_pages", ("endpoint", "run_started_at", "page"))
PULL_ALERTS = Table("monitoring", "pull_alerts", ("entity", "pull_day"))
PULL_INCIDENTS = Table("monitoring", "pull_incidents", INCIDENTS.keys)
FILE_ARRIVALS = Table(
    "monitoring", "file_arrivals", ("load_day", "source_file"), sorted_by="load_day"
)
DAILY_ARRIVALS = Table("monitoring", "daily_arrivals", ("load_day",))
CART_SIGHTINGS = Table(
    "monitoring", "cart_sightings", ("cart_id", "user_id"), sorted_by="cart_id"
)
CART_OWNER_ALERTS = Table("monitoring", "cart_owner_alerts", ("cart_id",))

PANELS = {
    "overview": Table("dashboard", "overview", ()),
    "categories": Table("dashboard", "categories", ("category",)),
    "top_customers": Table("dashboard", "top_customers", ("user_id",)),
    "predictions": Table("dashboard", "predictions", ("user_id",)),
}

CORE_TABLES = (
    STG_PRODUCTS,
    STG_USERS,
    STG_CARTS,
    ORDER_ITEMS,
    USER_PURCHASE_SUMMARY,
    REVENUE_BY_CATEGORY,
    USER_FEATURES,
)

STAGING_TABLES = {"products": STG_PRODUCTS, "users": STG_USERS, "carts": STG_CARTS}
ENTITIES = tuple(STAGING_TABLES)


def unreadable_files(entity: str) -> Table:
    """Return the table where staging quarantines the entity's files that are not JSON arrays."""
    return Table("intake", f"unreadable_{entity}_files", ("file_name",))


def conversion_failures(entity: str) -> Table:
    """Return the table where staging logs the entity's type conversion failures."""
    return Table(
        "intake",
        f"{entity}_conversion_failures",
        ("file_name", "record_index", "field"),
    )


ALL_TABLES = (
    *CORE_TABLES,
    LINE_TOTALS,
    DAILY_CATEGORY_REACH,
    USER_INTEREST_PREDICTIONS,
    FAILED_RESPONSES,
    QUARANTINED_FILES,
    ACCEPTED_FILES,
    FILES_TO_ARCHIVE,
    *map(unreadable_files, ENTITIES),
    *map(conversion_failures, ENTITIES),
    CHECK_RESULTS,
    INCIDENTS,
    PULL_VOLUMES,
    LOST_PAGES,
    PULL_ALERTS,
    PULL_INCIDENTS,
    FILE_ARRIVALS,
    DAILY_ARRIVALS,
    CART_SIGHTINGS,
    CART_OWNER_ALERTS,
    *PANELS.values(),
)

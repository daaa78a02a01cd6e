"""Transformations that build the order line fact table and the model's feature table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import ArithmeticException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.errors import BadInput
from cartloom.operators.changes import AFTER, BEFORE
from cartloom.operators.joins import join_one_to_one, join_dimension

# The cart line and product columns that an order line is built from.
CART_LINE_COLUMNS = ("cart_id", "user_id", "cart_date", "product_id", "quantity")
PRODUCT_COLUMNS = ("title", "category", "price")


def order_items(
    cart_lines: DataFrame, products: DataFrame, part: str | None = None
) -> DataFrame:
    """Price cart lines with the latest product version, dropping lines with unknown products.

    Lines already partitioned by product and the salt column ``part`` are joined without being
    reshuffled. ``products`` then needs that column too, with one row per product and salt value.
    """
    if part is None:
        priced = join_dimension(
            cart_lines, products.select("product_id", *PRODUCT_COLUMNS), "product_id"
        )
    else:
        # Use a shuffle hash join to avoid sorting the lines a second time.
        catalogue = products.select("product_id", part, *PRODUCT_COLUMNS).hint(
            "shuffle_hash"
        )
        priced = cart_lines.join(catalogue, ["product_id", part])
    return priced.select(_order_line_columns(F.col, F.col))


def build_order_item_pairs(
    line_pairs: DataFrame, product_pairs: DataFrame
) -> DataFrame:
    """Build before/after pairs of ``order_items`` from a batch's line and product pairs."""
    products = product_pairs.select(
        "product_id", F.struct(BEFORE, AFTER).alias("product")
    )

    def build_order_line(side: str) -> Column:
        line = F.col(side)
        product = F.col("product")[side]
        row = F.struct(_order_line_columns(line.getField, product.getField))
        return F.when(line.isNotNull() & product.isNotNull(), row).alias(side)

    joined = join_dimension(line_pairs, products, "product_id")
    return joined.select(
        "cart_id", "product_id", build_order_line(BEFORE), build_order_line(AFTER)
    )


def _order_line_columns(
    line_col: Callable[[str], Column], product_col: Callable[[str], Column]
) -> list[Column]:
    columns = {
        **{
            name: line_col(name)
            for name in ("cart_id", "user_id", "cart_date", "product_id")
        },
        "product_name": product_col("title"),
        "category": product_col("category"),
        "unit_price": product_col("price"),
        "quantity": line_col("quantity"),
        "revenue": line_col("quantity") * product_col("price"),
    }
    return [column.alias(name) for name, column in columns.items()]


def user_features(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Build the model's features and label for every buyer with a user record."""
    return join_one_to_one(summary, users.select("user_id", "city"), "user_id").select(
        "user_id",
        "total_orders",
        "total_items_purchased",
        "total_spend",
        "avg_item_spend",
        "avg_order_value",
        "favorite_category",
        "unique_categories_bought",
        "city",
    )


@contextmanager
def naming_overflows(lines: Callable[[], DataFrame]) -> Iterator[None]:
    """Re-raise a decimal overflow as ``BadInput``, naming the line with the largest amount.

    ``lines`` is only called and scanned after a failure.
    """
    try:
        yield
    except ArithmeticException as error:
        magnitude = F.greatest(F.abs("revenue"), F.abs("unit_price"))
        largest = lines().orderBy(magnitude.desc_nulls_last(), "product_id").first()
        raise BadInput(
            f"revenue is too large to sum exactly: product {largest.product_id} sells "
            f"{largest.quantity} at {largest.unit_price} in cart {largest.cart_id}"
        ) from error

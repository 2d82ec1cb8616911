"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.status import report_kept
from storelens.plans.model import StarModel
from storelens.sources.sinks import ensure_checkpoint_dir

#: Products of one order that a task pairs with the order's other products.
BLOCK = 1000


def baskets(m: StarModel) -> DataFrame:
    """The distinct (order_id, product_id) of kept lines with a known product."""
    kept_orders = m.fact_orders.where(report_kept()).select("order_id")
    lines = m.fact_order_items.select("order_id", "product_id").join(kept_orders, "order_id", "left_semi").distinct()
    return lines.join(m.dim_products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id")


def product_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """(order_id, product_a, product_b) for every two products of a basket, ``product_a`` the smaller.

    An order with more than ``block`` products is dealt into parts by product.
    Each part meets all products of the order, in a task of its own, so the work
    of a very large order is shared and no pair is lost or repeated.
    """
    parts = F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts")
    large = items.groupBy("order_id").agg(parts).where(F.col("parts") > 1)
    dealt = items.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    first = dealt.select("order_id", F.col("product_id").alias("product_a"), own.alias("part"))
    second = dealt.select("order_id", F.col("product_id").alias("product_b"), every.alias("part"))
    return first.join(second, ["order_id", "part"]).where("product_a < product_b").drop("part")


def products_bought_together(m: StarModel) -> DataFrame:
    """How often each two products share an order, and whether that is more often than chance.

    ``lift`` is the number of shared orders over the number expected if the two
    products were bought independently. Every pair that shares an order is
    returned. Quantities and repeated lines don't matter.
    """
    ensure_checkpoint_dir(m.spark)
    items = baskets(m).checkpoint()
    together = product_pairs(items).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    known = per_product.join(m.dim_products.select("product_id", "category"), "product_id")

    def side(name: str) -> DataFrame:
        return known.select(
            F.col("product_id").alias(f"product_{name}"), F.col("category").alias(f"category_{name}"), F.col("orders").alias(f"orders_{name}")
        )

    all_baskets = items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("baskets"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.join(side("a"), "product_a").join(side("b"), "product_b").join(F.broadcast(all_baskets)).select(
        "product_a", "product_b", "category_a", "category_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("baskets") / by_chance).alias("lift"),
    )

"""Order items and order lines: per-order tops, totals, revenue, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import trim_white
from linewise.operators.core import top_n_per_group, top_per_group


def priced_items(items: DataFrame) -> DataFrame:
    """Items with a price, one row per (order, item): exact copies collapse.

    Repartitioning on ``order_id`` first means the de-duplication and every
    later per-order step reuse one shuffle.
    """
    return (
        items.where(F.col("price").isNotNull())
        .repartition("order_id")
        .dropDuplicates(["order_id", "item_id", "price"])
    )


def top_item_per_order(items: DataFrame) -> DataFrame:
    """The highest-priced item of each order; ties go to the smallest item_id."""
    priced = items.where(F.col("price").isNotNull()).select("order_id", "item_id", "price")
    return top_per_group(priced, "order_id", [F.col("price").desc(), F.col("item_id").asc()])


def top3_items_per_order(items: DataFrame, n: int = 3) -> DataFrame:
    """``order_id, rank, item_id, price`` for the ``n`` dearest distinct items."""
    ranked = top_n_per_group(
        priced_items(items).select("order_id", "item_id", "price"),
        "order_id",
        [F.col("price").desc(), F.col("item_id").asc()],
        n,
    )
    return ranked.select("order_id", F.col("rank").cast("int"), "item_id", "price")


def order_item_stats(items: DataFrame) -> DataFrame:
    """Per order: distinct items, priced items, total, min and max price."""
    distinct = items.select("order_id", "item_id", "price").repartition("order_id").distinct()
    return distinct.groupBy("order_id").agg(
        F.countDistinct("item_id").alias("items"),
        F.count("price").alias("priced_items"),
        F.sum("price").cast("decimal(28,2)").alias("total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def usable(lines: DataFrame) -> F.Column:
    return F.col("price").isNotNull() & F.col("quantity").isNotNull()


def line_amount() -> F.Column:
    """price × quantity, exact: decimal(18,2) × int gives decimal(29,2)."""
    return (F.col("price") * F.col("quantity").cast("decimal(10,0)")).cast("decimal(29,2)")


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: buyer, all lines, usable lines, units and exact amount."""
    ok = usable(lines)
    return lines.groupBy("order_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).cast("bigint").alias("usable_lines"),
        F.sum(F.when(ok, F.col("quantity").cast("bigint"))).alias("units"),
        F.coalesce(F.sum(F.when(ok, line_amount())), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )


def user_spend(totals: DataFrame) -> DataFrame:
    """Per buyer: orders, units and amount, from :func:`order_totals`."""
    return totals.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """Per product: distinct orders, units and exact revenue over usable lines."""
    return (
        lines.where(usable(lines))
        .groupBy("product")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum(line_amount()).cast("decimal(38,2)").alias("revenue"),
        )
    )


def top_products_by_revenue(revenue: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most revenue: ``rank, product, revenue, units``.

    ``orderBy().limit()`` plans as a per-task top-n and a final merge of at
    most ``n`` rows per task; ranks are then numbered over those ``n`` rows.
    """
    from pyspark.sql import Window

    order = [F.col("revenue").desc(), F.col("product").asc()]
    top = revenue.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product", "revenue", "units"
    )


def products_bought_together(lines: DataFrame, part_size: int = 200) -> DataFrame:
    """Pairs of products found in the same orders: ``product_a, product_b, orders, orders_a, orders_b, lift``.

    ``lift`` tells how much more often the two meet than their own orders would make
    them by chance.  The products of a large order are dealt to parts of about
    ``part_size``, and every two parts are paired for themselves, so no task builds
    all pairs of such an order.
    """
    items = lines.select("order_id", "product").where("product IS NOT NULL").distinct()
    parts = F.ceil(F.count(F.lit(1)) / part_size).cast("int")
    large = items.groupBy("order_id").agg(parts.alias("parts")).where("parts > 1")
    dealt = items.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("product"), F.col("parts")).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = other.groupBy("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("product", "part")).alias("found"))
    pairs = met.select("low", "high", "found", F.explode("found").alias("a")).select("low", "high", "a", F.explode("found").alias("b")).where(
        (F.col("a.product") < F.col("b.product")) & ((F.col("low") == F.col("high")) | (F.col("a.part") != F.col("b.part"))))
    counts = pairs.groupBy(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(F.count(F.lit(1)).alias("orders"))
    single = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.countDistinct("order_id")).scalar()
    lift = F.col("orders") * total.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (counts.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


def product_neighbours(bought: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products most like each product: ``product, neighbour, likeness``.

    ``bought`` has one row per ``user_id`` and ``product``.  The likeness of two products
    is the share of users with both among those with at least one; ties go to the
    product that sorts first.
    """
    met = products_bought_together(bought.withColumnRenamed("user_id", "order_id"))
    likeness = F.col("orders") / (F.col("orders_a") + F.col("orders_b") - F.col("orders"))
    sides = [F.struct(F.col(a).alias("product"), F.col(b).alias("neighbour")) for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    both = met.select(likeness.alias("likeness"), F.inline(F.array(*sides)))
    return top_n_per_group(both, "product", [F.col("likeness").desc(), F.col("neighbour").asc()], n).select("product", "neighbour", "likeness")


def product_recommendations(lines: DataFrame, n: int = 10, neighbours: int = 20) -> DataFrame:
    """Up to ``n`` products for each buyer that they have not bought: ``user_id, rank, product, score``.

    A product scores the sum of its likeness to those of the buyer's products that
    have it among their ``neighbours``.  Names compare trimmed and lower-cased.  Each
    purchase meets one row with all neighbours of its product, so the join
    does not multiply rows before its shuffle.
    """
    bought = lines.select("user_id", F.lower(trim_white("product")).alias("product")).where("product <> ''").distinct()
    like = product_neighbours(bought, neighbours).groupBy("product").agg(
        F.collect_list(F.struct(F.col("neighbour").alias("product"), F.col("likeness").alias("score"), F.lit(False).alias("owned"))).alias("like"))
    own = F.struct("product", F.lit(0.0).alias("score"), F.lit(True).alias("owned"))
    offers = bought.join(like, "product", "left").select("user_id", F.inline(F.concat(F.array(own), F.coalesce("like", F.array()))))
    scores = offers.groupBy("user_id", "product").agg(F.sum("score").alias("score"), F.max("owned").alias("owned")).where("NOT owned")
    ranked = top_n_per_group(scores, "user_id", [F.round("score", 9).desc(), F.col("product").asc()], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "product", "score")


def order_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be priced, with the first reason that applies."""
    reason = (
        F.when(F.col("price").isNull(), "price_null")
        .when(F.col("quantity").isNull(), "quantity_null")
        .when(F.col("quantity") == 0, "quantity_zero")
        .when(F.col("quantity") < 0, "quantity_negative")
    )
    cols = ["order_id", "user_id", "product", "price", "quantity"]
    return lines.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def top3_lines_per_order(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per order the ``n`` lines with the largest amount, ranked 1..n.

    Ties go to product ascending, then price descending; lines still tied
    are identical in every output column.
    """
    priced = lines.where(usable(lines)).select(
        "order_id", "user_id", "product", "price", "quantity", line_amount().alias("amount")
    )
    ranked = top_n_per_group(
        priced,
        "order_id",
        [F.col("amount").desc(), F.col("product").asc(), F.col("price").desc()],
        n,
    )
    return ranked.select(
        "order_id", "user_id", "product", "price", "quantity", "amount", F.col("rank").cast("int")
    )

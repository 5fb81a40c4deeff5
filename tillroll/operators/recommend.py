"""Product recommendations from what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import top_k
from tillroll.session import saved


def _numbered(ids: DataFrame, out: str) -> DataFrame:
    """Every distinct row with a number; numbers rise in the order of the columns, and stand for long ids in what follows."""
    rows = ids.distinct().repartitionByRange(*ids.columns).sortWithinPartitions(*ids.columns)
    return saved(rows.withColumn(out, F.monotonically_increasing_id()), f"{out}-numbers")


def product_affinity(baskets: DataFrame, products: DataFrame, min_support: int = 10) -> DataFrame:
    """Products that share more receipts than chance would have it, in both directions, with their lift.

    ``baskets`` has one row per receipt with the tenant and the distinct numbers of its products, ``products`` has
    each number once. Pairs are built inside each receipt and counted with partial aggregation.
    """
    receipts = baskets.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("receipts"))
    n = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select(F.array_sort("items").alias("items")).select("items", F.posexplode("items").alias("at", "a"))
             .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_support))
    of_a = n.join(products, "product").select("tenant_id", F.col("product").alias("a"), F.col("n").alias("n_a"))
    counted = pairs.join(of_a, "a").join(n.select(F.col("product").alias("b"), F.col("n").alias("n_b")), "b").join(receipts, "tenant_id")
    # whole numbers keep ties at the fourth place exact
    lift = F.expr("(20000 * cast(receipts AS decimal(18,0)) * together + cast(n_a AS decimal(18,0)) * n_b)"
                  " div (2 * cast(n_a AS decimal(18,0)) * n_b)") / 10000
    scored = counted.select("a", "b", lift.alias("lift")).where("lift > 1")
    return scored.select(F.explode(F.array(
        F.struct(F.col("a").alias("bought"), F.col("b").alias("product")),
        F.struct(F.col("b").alias("bought"), F.col("a").alias("product")))).alias("pair"), "lift").select("pair.*", "lift")


def _stretch(place: Column) -> Column:
    """In which stretch of a list a place lies: the first 32, then up to 64, 128 and so on."""
    return F.greatest(F.length(F.bin(place - 1)) - 5, F.lit(0))


def candidates(owned: DataFrame, affinity: DataFrame, limit: int) -> DataFrame:
    """What may be recommended to each buyer, and why: all that can reach the first ``limit`` places, owned products among them.

    A product that sells with everything, like a carrier bag, goes with much of the catalogue. Of its partners,
    best first, a buyer who owns n products needs the first n + ``limit`` at most: n of them may be owned, and
    any later one has ``limit`` better ones before it. So the rows grow with purchases, not with buyers × catalogue.
    """
    best_first = Window.partitionBy("bought").orderBy(F.col("lift").desc(), "product")
    partners = affinity.withColumn("place", F.row_number().over(best_first)).withColumn("stretch", _stretch(F.col("place")))
    asked = (owned.select("buyer", (F.size("items") + limit).alias("needed"), F.explode("items").alias("bought"))
             .select("*", F.explode(F.sequence(F.lit(0), _stretch(F.col("needed")))).alias("stretch")))
    return (asked.join(partners, ["bought", "stretch"]).where("place <= needed")
            .select("buyer", "product", F.struct((-F.col("lift")).alias("score"), "bought").alias("reason")))


def product_recommendations(lines: DataFrame, receipts: DataFrame, products: DataFrame, min_support: int = 10,
                            limit: int = 5) -> DataFrame:
    """For every buyer, the products they never bought that go best with one they did buy.

    Products go together if at least ``min_support`` receipts hold both and their lift is above 1.
    """
    known = _numbered(products.select("tenant_id", F.col("id").alias("product_id")), "product")
    buyers = _numbered(receipts.where("customer_id IS NOT NULL").select("tenant_id", "customer_id"), "buyer")
    owners = (receipts.select("tenant_id", F.col("id").alias("transaction_id"), "customer_id").join(buyers, ["tenant_id", "customer_id"], "left")
              .groupBy("tenant_id", "transaction_id").agg(F.collect_set("buyer").alias("buyers")))
    baskets = saved(lines.select("tenant_id", "transaction_id", "product_id").join(known, ["tenant_id", "product_id"])
                    .groupBy("tenant_id", "transaction_id").agg(F.collect_set("product").alias("items"))
                    .join(owners, ["tenant_id", "transaction_id"]).select("tenant_id", "items", "buyers"), "baskets")

    affinity = product_affinity(baskets, known.select("tenant_id", "product"), min_support)
    owned = saved(baskets.select(F.explode("buyers").alias("buyer"), "items").select("buyer", F.explode("items").alias("product")).distinct()
                  .groupBy("buyer").agg(F.collect_list("product").alias("items")), "owned")
    found = candidates(owned, affinity, limit)
    # owned products come along without a reason, so that one shuffle by buyer serves to drop them and to rank the rest
    own = owned.select("buyer", F.explode("items").alias("product"), F.lit(None).cast(found.schema["reason"].dataType).alias("reason"))
    new = (found.unionByName(own).repartition("buyer").groupBy("buyer", "product")
           .agg(F.min("reason").alias("best"), F.count_if(F.col("reason").isNull()).alias("owned")).where("owned = 0")
           .select("buyer", "product", F.col("best.bought").alias("because"), (-F.col("best.score")).alias("score")))
    ranked = top_k(new, ["buyer"], [F.col("score").desc(), F.col("product")], limit)
    because = known.select(F.col("product").alias("because"), F.col("product_id").alias("because_product_id"))
    return (ranked.join(buyers, "buyer").join(known.select("product", "product_id"), "product").join(because, "because")
            .select("tenant_id", "customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "because_product_id", "score"))

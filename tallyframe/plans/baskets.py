"""What is bought together: association rules between the product categories of one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_tables
from tallyframe.workspace import scratch_dir

MIN_BASKETS = 5
# A frequent set stands in at least one of so many baskets.
MAX_RARITY = 1000


def order_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, items): the different categories of each order that has any."""
    categories = products.where("product_category_name is not null").select("product_id", "product_category_name")
    bought = lines.where("order_id is not null").select("order_id", "product_id").distinct().join(categories, "product_id")
    return bought.groupBy("order_id").agg(F.collect_set("product_category_name").alias("items"))


def commerce_basket_rules(lines: DataFrame, products: DataFrame, work: str) -> DataFrame:
    """(antecedent, consequent, n_baskets, confidence, lift) for every split of a frequent set into one category and the rest.

    The baskets are stored in ``work``, a new folder, since mining reads them more than once. Every
    part of a frequent set is frequent too, so all counts a rule needs are among the mined sets.
    """
    order_baskets(lines, products).write.parquet(work)
    baskets = lines.sparkSession.read.schema("order_id string, items array<string>").parquet(work)
    n = baskets.count()
    least = max(MIN_BASKETS, -(-n // MAX_RARITY))
    # Half a basket less, so that rounding the share cannot exclude sets of exactly ``least`` baskets.
    mined = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(n, 1), 1.0)).fit(baskets)
    sets = mined.freqItemsets.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq")

    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_baskets"), F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n_baskets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    counted = rules.join(sets.select(F.col("items").alias("antecedent"), "freq"), "antecedent").join(single, "consequent")
    confidence = F.col("n_baskets") / F.col("freq")
    return counted.select(
        "antecedent", "consequent", "n_baskets", confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / F.lit(n))).alias("lift"),
    )


def commerce_basket_rules_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return commerce_basket_rules(*read_tables(spark, root, "order_lines", "products"), f"{scratch_dir(spark, 'baskets')}/orders")

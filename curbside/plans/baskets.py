"""Items bought together: order baskets, frequent itemsets and association rules.

Frequent itemsets come from Spark ML's parallel FP-Growth. Rules are derived
from the itemsets themselves (FP-Growth's own rules have single-item
consequents): every frequent itemset of two or more items is split into all
non-empty antecedent / consequent pairs by bit masks, and both sides look up
their support in the itemset table, which downward closure guarantees holds
them.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import storage, tables


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with at least one item: the ascending array of items with summed quantity >= 1."""
    per_item = lines.groupBy("order_id", "menu_item_id").agg(F.sum("quantity").alias("q")).filter(F.col("q") >= 1)
    return per_item.groupBy("order_id").agg(F.array_sort(F.collect_list("menu_item_id")).alias("items"))


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.025) -> DataFrame:
    """Itemsets with support at least ``min_support``: ascending items, size and support."""
    n = basket_df.select(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        (F.col("freq") / n).alias("support"),
    )


def basket_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.025) -> DataFrame:
    """Frequent itemsets of the order baskets."""
    stored = storage.materialize(baskets(tables.lines_by_order(spark, data_dir)), "baskets")
    return frequent_itemsets(stored, min_support)


def association_rules(itemsets: DataFrame, min_lift: float = 14.0) -> DataFrame:
    """Rules A -> C from every split of each frequent itemset of two or more items.

    support = support(A u C); confidence = support / support(A);
    lift = confidence / support(C); leverage = support - support(A) support(C);
    conviction = (1 - support(C)) / (1 - confidence), null when confidence is 1.
    """
    multi = itemsets.filter(F.col("size") >= 2)
    top = F.pow(F.lit(2), F.col("size")).cast("int") - 2
    masks = multi.withColumn("mask", F.explode(F.sequence(F.lit(1), top)))

    def in_a(x, i):
        return F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0

    splits = masks.select(
        F.filter("items", in_a).alias("antecedent"),
        F.filter("items", lambda x, i: ~in_a(x, i)).alias("consequent"),
        F.col("support"),
    )
    sup = itemsets.select("items", "support")
    a = sup.select(F.col("items").alias("antecedent"), F.col("support").alias("support_a"))
    c = sup.select(F.col("items").alias("consequent"), F.col("support").alias("support_c"))
    rules = splits.join(a, "antecedent").join(c, "consequent")
    conf = F.col("support") / F.col("support_a")
    rules = rules.select(
        "antecedent",
        "consequent",
        "support",
        conf.alias("confidence"),
        (conf / F.col("support_c")).alias("lift"),
        (F.col("support") - F.col("support_a") * F.col("support_c")).alias("leverage"),
        F.when(conf < 1, (1 - F.col("support_c")) / (1 - conf)).alias("conviction"),
    )
    return rules.filter(F.col("lift") >= min_lift)


def basket_association_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.025, min_lift: float = 14.0
) -> DataFrame:
    """Association rules with enough lift, from the frequent itemsets of the order baskets."""
    itemsets = storage.materialize(basket_frequent_itemsets(spark, data_dir, min_support), "itemsets")
    return association_rules(itemsets, min_lift)

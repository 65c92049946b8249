"""Recommendations of products that each customer has not yet purchased."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import filter_known_customers
from tillroll.operators.cooccurrence import frequent_pairs
from tillroll.operators.joins import LookupTable, lookup_join
from tillroll.operators.ranking import top_per_group, with_running_total
from tillroll.scratch import materialize
from tillroll.session import partitions_at_least, run_concurrently

_RECOMMENDATION_KEYS = ["customer_id", "stock_code"]
# Store confidences as integer thousandths so that sums are exact and ties are stable.
_PER_MILLE = 1_000
# Each shard's candidates are aggregated and ranked in one task. Most customers have a single shard.
_SHARD_KEYS = ["customer_id", "shard"]
_TARGET_COLUMNS = ["rank", "buyers", "confidence"]
_RULES_PER_ROW = 256
_CANDIDATES_PER_TASK = 1_500_000


def product_recommendations(
    sales: DataFrame,
    cutoff: date,
    n: int = 10,
    min_orders: int = 3,
    min_confidence: float = 0.1,
    affinity_weight: float = 10,
    codes_per_shard: int = 4_096,
) -> DataFrame:
    """Return the top ``n`` products per customer, trained on known customers' sales before the cutoff.

    The score is popularity (the product's share of all buyers) plus weighted affinity (association
    rule confidence averaged over the customer's purchases). Products with no matching rule score on
    popularity alone, so only the most popular unpurchased ones need to be considered. This gives the
    exact top ``n`` of the whole catalog without a cross join of customers and products.

    Rules are shuffled by customer as arrays, then aggregated and pruned within each partition.
    Customers with more than ``codes_per_shard`` stock codes are sharded across several tasks.
    """
    history = filter_known_customers(sales).filter(F.col("day") < cutoff)
    history = materialize(
        history.select("invoice_no", *_RECOMMENDATION_KEYS).distinct()
    )
    baskets = history.select(
        F.concat_ws(" ", "customer_id", "invoice_no"), "stock_code"
    )
    (purchases, customers, ranked_products), rules = run_concurrently(
        sales.sparkSession,
        [
            lambda: _aggregate_purchase_history(history),
            lambda: _mine_association_rules(baskets, min_orders, min_confidence),
        ],
    )
    popularity = F.try_divide("buyers", F.lit(customers.count()))
    affinity = F.coalesce(F.col("evidence") / _PER_MILLE / F.col("purchases"), F.lit(0))
    customers = customers.withColumn(
        "shards", F.ceil(F.col("codes") / codes_per_shard).cast("int")
    )
    candidates = _candidates(purchases, customers, ranked_products, rules, n)
    top_candidates = _top_candidates_per_shard(
        candidates, popularity + affinity_weight * affinity, n
    )
    scored = lookup_join(top_candidates, ranked_products, "rank").withColumn(
        "score", F.coalesce("score", popularity)
    )
    recommendations = top_per_group(
        scored, ["customer_id"], n, [F.desc("score"), "stock_code"]
    )
    return recommendations.select("customer_id", "position", "stock_code", "score")


def _aggregate_purchase_history(
    history: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return customer-product purchase counts, customer totals, and products ranked by buyer count."""
    purchases = materialize(
        history.groupBy(*_RECOMMENDATION_KEYS).agg(F.count("*").alias("times"))
    )
    customers = materialize(
        purchases.groupBy("customer_id").agg(
            F.count("*").alias("codes"), F.sum("times").alias("purchases")
        )
    )
    buyer_counts = purchases.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    ranked_products = with_running_total(
        buyer_counts, [F.desc("buyers"), "stock_code"], "buyers"
    ).select(
        "stock_code",
        F.col("position").cast("int").alias("rank"),
        F.col("buyers").cast("int"),
    )
    return purchases, customers, materialize(ranked_products)


def _build_target_lookup(ranked_products: DataFrame, rules: DataFrame) -> LookupTable:
    """Collect each product's rule ``targets`` into bounded arrays. Null confidence marks the product itself."""
    self_rules = ranked_products.withColumn("because", F.col("stock_code"))
    position = F.row_number().over(Window.partitionBy("because").orderBy("rank"))
    target = F.struct(
        "rank", "buyers", F.col("confidence").cast("short").alias("confidence")
    )
    return LookupTable(
        lookup_join(rules, ranked_products, "stock_code")
        .unionByName(self_rules, allowMissingColumns=True)
        .withColumn("part", F.ceil(position / _RULES_PER_ROW))
        .groupBy("because", "part")
        .agg(F.collect_list(target).alias("targets"))
        .select(F.col("because").alias("stock_code"), "targets")
    )


def _generate_candidates(
    purchase_targets: DataFrame, customers: DataFrame
) -> DataFrame:
    """Partition each purchased product's ``targets`` across the customer's shards by rank."""
    shards = F.col("shards")
    targets = F.col("targets")
    multi_shard_customers = LookupTable(
        customers.filter(shards > 1).select("customer_id", "shards")
    )
    target_shards = F.array_distinct(
        F.transform(targets["rank"], lambda rank: rank % shards)
    )
    targets_in_shard = F.filter(
        targets, lambda target: target["rank"] % shards == F.col("shard")
    )
    return (
        multi_shard_customers.join(purchase_targets, "customer_id", "left")
        .withColumn(
            "shard",
            F.explode(F.when(shards > 1, target_shards).otherwise(F.array(F.lit(0)))),
        )
        .withColumn("targets", F.when(shards > 1, targets_in_shard).otherwise(targets))
        # One array per field takes a quarter of the space of an array of structs.
        .select(
            *_SHARD_KEYS,
            "times",
            *(targets[name].alias(name) for name in _TARGET_COLUMNS),
        )
    )


def _candidates(
    purchases: DataFrame,
    customers: DataFrame,
    ranked_products: DataFrame,
    rules: DataFrame,
    n: int,
) -> DataFrame:
    """Return unpurchased candidates per customer. ``buyers`` and ``evidence`` are null if no rule matches."""
    target_lookup = _build_target_lookup(ranked_products, rules)
    purchase_targets = target_lookup.join(purchases, "stock_code")
    shard, shards = F.col("shard"), F.col("shards")
    customer_shards = customers.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), shards - 1))
    )
    # The top (codes + n) ranks always include n that the customer has not purchased.
    ranks = F.sequence(
        F.when(shard > 0, shard).otherwise(shards),
        (F.col("codes") + n).cast("int"),
        shards,
    )
    empty_arrays = (F.array().alias(name) for name in ("buyers", "confidence"))
    popular_candidates = customer_shards.select(
        *_SHARD_KEYS, ranks.alias("rank"), *empty_arrays
    )

    row_estimate = F.sum(F.col("buyers").cast("bigint") * (F.size("targets") + 1))
    num_candidates = (
        target_lookup.stored.join(ranked_products, "stock_code")
        .agg(row_estimate)
        .first()[0]
        or 0
    )
    num_partitions = partitions_at_least(
        purchases.sparkSession, num_candidates, _CANDIDATES_PER_TASK
    )
    totals = customer_shards.select(*_SHARD_KEYS, "purchases").repartition(
        num_partitions, *_SHARD_KEYS
    )
    return (
        _generate_candidates(purchase_targets, customers)
        .unionByName(popular_candidates, allowMissingColumns=True)
        .repartition(num_partitions, *_SHARD_KEYS)
        .join(totals.hint("merge"), _SHARD_KEYS)
        .select(
            *_SHARD_KEYS, "purchases", "times", F.inline(F.arrays_zip(*_TARGET_COLUMNS))
        )
        .groupBy(*_SHARD_KEYS, "purchases", "rank")
        .agg(
            F.max("buyers").alias("buyers"),
            F.sum(F.col("times") * F.col("confidence")).alias("evidence"),
            F.bool_or(F.col("buyers").isNotNull() & F.col("confidence").isNull()).alias(
                "owned"
            ),
        )
        .filter(~F.col("owned"))
    )


def _top_candidates_per_shard(
    candidates: DataFrame, score: Column, n: int
) -> DataFrame:
    """Keep each shard's top ``n`` scored candidates, including ties, and its ``n`` most popular unscored ones."""
    is_unscored = F.col("score").isNull()
    window = Window.partitionBy(*_SHARD_KEYS, is_unscored).orderBy(
        F.desc("score"), F.when(is_unscored, F.col("rank"))
    )
    ranked = candidates.withColumn("score", score).withColumn(
        "place", F.rank().over(window)
    )
    return materialize(
        ranked.filter(F.col("place") <= n).select("customer_id", "rank", "score")
    )


def _mine_association_rules(
    basket_items: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return rules as (because, stock_code, confidence) rows, where ``because`` is the antecedent.

    A product's confidences sum to its mean basket size, so ``min_confidence`` bounds its rule count.
    """
    directed_pairs = F.stack(
        F.lit(2), "item_a", "item_b", "baskets_a", "item_b", "item_a", "baskets_b"
    )
    confidence = F.col("together") / F.col("baskets")
    return materialize(
        frequent_pairs(basket_items, min_orders)
        .select("together", directed_pairs.alias("because", "stock_code", "baskets"))
        .filter(confidence >= min_confidence)
        .select(
            "because",
            "stock_code",
            F.floor(confidence * _PER_MILLE).alias("confidence"),
        )
    )

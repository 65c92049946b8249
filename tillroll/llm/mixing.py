"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit its target. The remainder is sampled in
order of exponential keys divided by document quality (Efraimidis and Spirakis, 2006) until the
cumulative size reaches the budget. This reduces to an epoch count and a cutoff key per source, so
the texts are never sorted, and are not shuffled if that quota table can be broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.training import uniform
from tillroll.llm.words import WORD_PATTERN, sanitise_text
from tillroll.operators.joins import LookupTable, lookup_join
from tillroll.operators.ranking import with_running_total
from tillroll.scratch import materialize_and_clean_up, materialize

Weights = Sequence[float] | Mapping[str | None, float]


def word_count(text: Column | str = "text") -> Column:
    return F.regexp_count(sanitise_text(text), F.lit(WORD_PATTERN)).cast("long")


def letter_share(text: Column | str = "text") -> Column:
    """Return the fraction of characters that are letters or whitespace, as a heuristic quality weight."""
    other_char_count = F.regexp_count(sanitise_text(text), F.lit(r"[^\p{L}\s]"))
    return 1 - other_char_count / (F.length(sanitise_text(text)) + 1)


def plan(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    quality: Column,
    volume: float,
    max_epochs: float,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``size``, ``source_size``, ``target`` and ``copies``.

    A budget of ``volume`` times the total size is allocated to sources by ``weights``: either a mapping
    (missing sources get 0) or a list cycled over the sources in code point order, nulls last. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.

    Documents are never split, so a source misses its target by at most half a document. Null or negative
    sizes count as 0, and such documents are never sampled. Documents with null, NaN or non-positive
    quality are sampled last. Sampling depends only on doc_id, size and quality, so it is deterministic
    regardless of partitioning. Rows that tie on all three are sampled individually.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(
            F.col("source").isNull().alias("last"), F.col("source").alias("name")
        ).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1e-300)).alias(
            "quality"
        ),
    )
    sampling_key = -F.log(uniform("row.doc_id", "size", "quality")) / F.col("quality")
    rows = rows.withColumn("turn", F.struct(sampling_key.alias("key"), "size"))
    keys_df = materialize(rows.select("source", "size", "turn"))
    quotas = LookupTable(
        materialize_and_clean_up(
            spark,
            lambda: _with_source_quotas(
                keys_df, _compute_source_targets(keys_df, weights, volume, max_epochs)
            ),
        )
    )
    joined_df = quotas.join(rows, "source", like=keys_df)
    within_cutoff = F.col("turn") <= F.col("last.turn")
    cutoff_splits_tie = F.col("last.taken") < F.col("last.rows")
    if quotas.stored.filter(cutoff_splits_tie).isEmpty():
        return _with_copies(joined_df, within_cutoff)
    is_tied = (cutoff_splits_tie & (F.col("turn") == F.col("last.turn"))).eqNullSafe(
        True
    )
    return _with_copies(joined_df.filter(~is_tied), within_cutoff).union(
        _break_sampling_ties(joined_df.filter(is_tied))
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    quality: Column,
    volume: float,
    max_epochs: float,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated by its ``copies`` count from ``plan``."""
    plan_df = plan(docs, weights, size, quality, volume, max_epochs)
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return plan_df.select("row", F.explode(repeats)).select("row.*")


def _with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    return df.select("row", "size", "source_size", "target", copies.alias("copies"))


def _break_sampling_ties(tied_df: DataFrame) -> DataFrame:
    """Break ties at the cutoff. Identical rows need a generated id, which is stable only once materialized."""
    tiebreakers = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "number": F.monotonically_increasing_id(),
    }
    ranked_df = with_running_total(
        materialize(tied_df.withColumns(tiebreakers)), ["source", *tiebreakers], "size"
    )
    # Positions are consecutive within a source, so each remainder occurs exactly once.
    return _with_copies(
        ranked_df, F.col("position") % F.col("last.rows") < F.col("last.taken")
    )


def _compute_source_targets(
    keys_df: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, target and ``start`` offset in the running total of source sizes."""
    sizes = keys_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked_df = with_running_total(materialize(sizes), ["source"], "source_size")
    sources = materialize(ranked_df.withColumn("weight", _source_weight(weights)))
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")

    # Water-filling: raise the target per unit of weight until no more sources hit their cap.
    scale, prev_num_uncapped = 0.0, None
    while True:
        is_capped = cap < weight * scale
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(~is_capped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            break
        scale = max(scale, (volume * total_size - capped_size) / uncapped_weight)
        prev_num_uncapped = num_uncapped
    start = (F.col("running_total") - F.col("source_size")).alias("start")
    return sources.select(
        "source", "source_size", F.least(cap, weight * scale).alias("target"), start
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        source = F.col("source.name")
        cases = (
            F.when(source.eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit(values)[((F.col("position") - 1) % len(values)).cast("int")]


def _with_source_quotas(keys_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and the cutoff of its partial epoch (``last``).

    The cutoff holds the sampling key (``turn``), the number of tied ``rows``, and how many are ``taken``.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = targets.withColumn("epochs", epochs)
    end = F.col("start") + F.col("target") - F.col("epochs") * F.col("source_size")
    eligible_by_key = keys_df.filter(F.col("size") > 0).groupBy("source", "turn")
    key_totals = eligible_by_key.agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    # Ranges of (source, key) are summed in parallel, so a large source is spread over many tasks.
    cumulative_df = with_running_total(key_totals, ["source", "turn"], "size")
    cumulative_df = lookup_join(
        materialize(cumulative_df), quotas.select("source", end.alias("end")), "source"
    )
    remaining_budget = F.col("end") - (F.col("running_total") - F.col("size"))
    num_sampled = F.least("rows", F.floor(remaining_budget / F.col("turn.size") + 0.5))
    cutoff = F.max(F.struct("turn", "rows", num_sampled.alias("taken"))).alias("last")
    return quotas.join(
        cumulative_df.filter(num_sampled > 0).groupBy("source").agg(cutoff),
        "source",
        "left",
    )

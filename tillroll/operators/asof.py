"""A skew-tolerant as-of join that avoids a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize

_SECONDS_PER_BUCKET = 86_400


def asof_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Join each ``left`` row to the latest event with the same keys at or before its time.

    Both sides must have ``keys`` and ``time_col``, in whole seconds. Adds ``match``, a struct of the
    event's ``time_col`` and ``value_col``, or null if unmatched. Ties are broken by the greatest
    value. Null keys or times never match.

    Both sides are unioned into one timeline per key, with one row per second, rather than joined
    directly. The latest event is forward-filled within each day and then across days. Even for a hot
    key, a window partition therefore holds at most one row per second of a day, or one row per day.
    """
    join_keys = [*keys, time_col]
    query_rows = left.select(*join_keys, F.lit(True).alias("asked"))
    event_rows = events.select(*join_keys, F.struct(time_col, value_col).alias("match"))
    timeline = (
        event_rows.unionByName(query_rows, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("match").alias("match"), F.max("asked").alias("asked"))
        .withColumn("slice", F.floor(F.col(time_col) / _SECONDS_PER_BUCKET))
    )
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(time_col)
    timeline = materialize(
        timeline.withColumns(
            {
                "match": F.max("match").over(bucket_window),
                "closes_slice": F.lead(time_col).over(bucket_window).isNull(),
            }
        ).filter(F.col("asked") | F.col("closes_slice"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_matches = timeline.filter("closes_slice").select(
        *keys, "slice", F.max("match").over(preceding_window).alias("carried")
    )
    matches = (
        timeline.filter("asked")
        .join(previous_matches, [*keys, "slice"])
        .select(*join_keys, F.coalesce("match", "carried").alias("match"))
    )
    return lookup_join(left, matches, join_keys, "left")

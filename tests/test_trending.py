"""Tests for the trending products stream: shuffle volume and totals for edge-case lines."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df, make_line, collect_tuples
from tillroll.functions import money
from tillroll.operators.cleaning import enrich
from tillroll.sources.tables import SCHEMAS, read_feed
from tillroll.streaming.products import start_trending_products
from tillroll.streaming.runner import StreamJob, StreamTarget


def run_trending_job(spark, base_dir, name: str, lines: list) -> StreamJob:
    (base_dir / "inbox").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(lines, SCHEMAS["feed_lines"]),
        base_dir / "inbox" / f"{name}.parquet",
    )
    target = StreamTarget(
        f"{base_dir}/output", f"{base_dir}/progress", drain=True, state_partitions=2
    )
    job = start_trending_products(enrich(read_feed(spark, f"{base_dir}/inbox")), target)
    job.wait()
    return job


def get_totals_shuffle_metric(job: StreamJob, metric: str) -> int:
    node = job.queries[0]._jsq.streamingQuery().lastExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply(metric).value()


def test_shuffle_rows_are_compact_and_hot_key_is_pre_aggregated(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        make_line(
            line_id=n,
            stock_code=str(n) if n < 2_000 else "hot",
            quantity=rng.randint(1, 12),
            unit_price=rng.randint(1, 40) / 4,
            invoice_date=f"2024-01-{rng.randint(10, 19)} 10:00:00",
        )
        for n in range(4_000)
    ]
    job = run_trending_job(spark, tmp_path, "all", lines)
    shuffled_row_count = get_totals_shuffle_metric(job, "shuffleRecordsWritten")
    assert shuffled_row_count < len(lines)
    assert (
        get_totals_shuffle_metric(job, "shuffleBytesWritten") < 40 * shuffled_row_count
    )


def test_edge_case_lines_and_large_amounts_sum_exactly_across_batches(spark, tmp_path):
    first_batch = [
        make_line(line_id=1, stock_code="carry", unit_price=9_999_999.99),
        make_line(
            line_id=2, stock_code="huge", quantity=2_000_000_000, unit_price=1e20
        ),
        make_line(
            line_id=3, stock_code="unpriced", quantity=2, unit_price=float("inf")
        ),
        make_line(line_id=4, stock_code=None),
        make_line(line_id=5, invoice_date=None),
        make_line(line_id=None, stock_code="", unit_price=0.001),
    ]
    second_batch = [
        make_line(line_id=6, stock_code="carry", unit_price=0.02),
        make_line(line_id=7, stock_code="carry", unit_price=10_000_000.0),
        make_line(
            line_id=8, stock_code="huge", quantity=2_000_000_000, unit_price=1e19
        ),
    ]
    assert run_trending_job(spark, tmp_path, "empty", []).read().isEmpty()
    run_trending_job(spark, tmp_path, "first", first_batch * 2)
    ranking = run_trending_job(
        spark, tmp_path, "later", first_batch + second_batch
    ).read()
    top_products = [
        ("huge", 4_000_000_000, 2.2e29),
        ("carry", 3, 20_000_000.01),
        ("unpriced", 2, 0),
        ("", 1, 0),
    ]
    window_starts = [date(2023, 12, 26) + timedelta(days) for days in range(7)]
    expected = [
        (start, position, *row)
        for start in window_starts
        for position, row in enumerate(top_products, 1)
    ]
    assert sorted(collect_tuples(ranking)) == expected


def test_digit_group_sums_preserve_precision(spark):
    amounts = [
        0,
        -7,
        -(10**20) - 1,
        10**36 - 1,
        *(10**n + offset for n in range(36) for offset in (-1, 0, 1)),
    ]
    amounts_df = make_df(spark, [(str(amount),) for amount in amounts], "amount string")
    groups = money.to_digit_groups(F.col("amount").cast(money.PENCE_TYPE))
    sums_df = amounts_df.rollup("amount").agg(
        money.from_digit_groups([F.sum(group) for group in groups])
    )
    assert dict(collect_tuples(sums_df)) == {None: sum(amounts)} | {
        str(n): n * amounts.count(n) for n in amounts
    }

"""Streams give the batch answer however the feed is cut, stopped, restarted or replayed."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import HEADER
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_line,
    run_sql,
    collect_tuples,
)
from tillroll.analytics.kpis import kpi_summary
from tillroll.operators.cleaning import enrich
from tillroll.plans import inputs, sql, streams
from tillroll.session import overridden
from tillroll.sources.invoice_csv import watch_folder
from tillroll.sources.tables import SCHEMAS, read_feed
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming import (
    cancellations,
    customer_value,
    ingest,
    products,
    sessions,
    totals,
)
from tillroll.streaming.runner import StreamTarget

JOBS = {
    ingest.start_valid_sales: streams.STREAM_VALID_SALES_SQL,
    totals.start_country_totals: streams.STREAM_COUNTRY_TOTALS_SQL,
    totals.start_hourly_revenue: streams.STREAM_HOURLY_REVENUE_SQL,
    totals.start_order_totals: streams.STREAM_ORDER_TOTALS_SQL,
    totals.start_feed_health: streams.STREAM_FEED_HEALTH_SQL,
    products.start_trending_products: streams.STREAM_TRENDING_PRODUCTS_SQL,
    products.start_price_alerts: streams.STREAM_PRICE_ALERTS_SQL,
    customer_value.start_customer_rfm: streams.STREAM_CUSTOMER_RFM_SQL,
    sessions.start_order_sessions: streams.STREAM_ORDER_SESSIONS_SQL,
    cancellations.start_quick_cancellations: streams.STREAM_QUICK_CANCELLATIONS_SQL,
}
JOBS_REQUIRING_HISTORY = {
    products.start_price_alerts,
    customer_value.start_customer_rfm,
}

DROP_FILES = [
    ["1,A,HEART,6,2024-01-01 08:00:00,2.55,7,United Kingdom"],
    [
        '1,B,"LAMP 7"", RED",6,2024-01-01 08:00:00,3.39,7,United Kingdom',
        "2,C,MUG,2,,1.85,8,France",
    ],
    ["C3,C,MUG,-1,2024-01-02 09:00:00,1.85,8,France"],
]
FIRST_RANKING = [(1, "United Kingdom", 15.30, 1, 6)]
FINAL_RANKING = [(1, "United Kingdom", 35.64, 1, 12), (2, "France", 3.70, 1, 2)]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def target(tmp_path) -> StreamTarget:
    # Buckets so small that even these tables are split into them.
    return StreamTarget(
        f"{tmp_path}/output", f"{tmp_path}/progress", drain=True, bucket_bytes=2_048
    )


def read_enriched_feed(spark, inbox: Path, max_files: int | None = None):
    return enrich(read_feed(spark, str(inbox), max_files))


def read_enriched_csv_stream(spark, inbox: Path):
    return enrich(watch_folder(spark, str(inbox)))


def write_feed_batches(data_dir: str, inbox: Path, *quarters: int) -> None:
    """Send quarters of the feed. It is in random order, so lines come late and copies far apart."""
    feed = pq.read_table(f"{data_dir}/feed_lines.parquet")
    for quarter in quarters:
        pq.write_table(feed[quarter::4], inbox / f"{quarter}.parquet")


def drop(inbox: Path, name: str, records: list[str]) -> None:
    unfinished = inbox / f"_{name}"
    unfinished.write_text("\n".join([HEADER, *records, ""]))
    unfinished.rename(inbox / name)


@pytest.mark.parametrize("start", JOBS, ids=lambda start: start.__name__)
def test_batches_restarts_and_a_replay_do_not_change_the_result(
    spark, awkward_dir, inbox, target, start
):
    history = (
        [inputs.lines(spark, awkward_dir)] if start in JOBS_REQUIRING_HISTORY else []
    )

    def run():
        return start(
            read_enriched_feed(spark, inbox, max_files=1), *history, target
        ).wait()

    write_feed_batches(awkward_dir, inbox, 0, 1)
    run()
    # As after a crash between writing a batch's output and recording that it is done.
    commits = list(Path(target.checkpoint).glob("*/commits/1"))
    assert commits
    for commit in commits:
        commit.unlink()
        commit.with_name(".1.crc").unlink(missing_ok=True)
    write_feed_batches(awkward_dir, inbox, 2, 3)
    pq.write_table(make_arrow_table([], SCHEMAS["feed_lines"]), inbox / "empty.parquet")
    assert_matches_sql(run(), awkward_dir, JOBS[start])
    assert_matches_sql(run(), awkward_dir, JOBS[start])


def test_live_indicators_equal_the_batch_ones(spark, awkward_dir, inbox, target):
    for quarters in ([0], [1, 2, 3]):
        write_feed_batches(awkward_dir, inbox, *quarters)
        live = totals.start_kpis(
            read_enriched_feed(spark, inbox, max_files=2), target
        ).wait()
    exact = kpi_summary(enrich(inputs.read_feed_table(spark, awkward_dir)))
    assert collect_tuples(live) == collect_tuples(exact.select(live.columns))
    assert len(list(Path(target.output, "kpis").iterdir())) == 3


def test_late_and_untimed_sales_are_set_aside(spark, awkward_dir, target):
    totals.start_hourly_revenue(
        inputs.read_feed_stream(spark, awkward_dir), target
    ).wait()
    late = "ts IS NULL OR sent_at > ts + INTERVAL 24 HOURS"
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(f"{target.output}/late_sales").select("line_id")
        ),
        run_sql(
            awkward_dir, f"WITH {sql.DELIVERIES} SELECT line_id FROM sales WHERE {late}"
        ),
    )


def test_estimated_orders_stay_close(spark, sample_dir):
    exact = run_sql(
        sample_dir,
        f"WITH {sql.DELIVERIES} SELECT country, {sql.ORDERS} FROM sales GROUP BY 1",
    )
    estimated = collect_tuples(streams.stream_approx_orders(spark, sample_dir))
    assert dict(estimated) == pytest.approx(dict(exact), rel=0.05)


def test_the_ranking_runs_until_stopped_and_prints_each_batch(
    spark, tmp_path, inbox, capsys
):
    endless = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/progress")
    job = totals.start_country_ranking(read_enriched_csv_stream(spark, inbox), endless)
    (query,) = job.queries
    try:
        assert job.read().isEmpty()
        (inbox / "_still_arriving.csv").write_text("\n".join([HEADER, *DROP_FILES[0]]))
        for number, expected in enumerate(
            [FIRST_RANKING, FINAL_RANKING, FINAL_RANKING]
        ):
            drop(inbox, f"{number}.csv", DROP_FILES[number])
            query.processAllAvailable()
            assert collect_tuples(job.read()) == expected
        assert query.isActive
    finally:
        job.stop()
    assert capsys.readouterr().out.count("United Kingdom") == 3


def test_a_restart_reads_no_file_again_and_a_new_target_starts_from_zero(
    spark, tmp_path, inbox, target
):
    def run(where):
        return collect_tuples(
            totals.start_country_ranking(
                read_enriched_csv_stream(spark, inbox), where
            ).wait()
        )

    drop(inbox, "0.csv", DROP_FILES[0])
    assert run(target) == FIRST_RANKING
    drop(inbox, "0.csv", [])
    drop(inbox, "1.csv", DROP_FILES[1])
    # A file that was written long ago and moved in only now counts too.
    os.utime(inbox / "1.csv", (1e9, 1e9))
    assert run(target) == FINAL_RANKING
    fresh = StreamTarget(
        f"{tmp_path}/new-output", f"{tmp_path}/new-progress", drain=True
    )
    assert run(fresh) == [(1, "United Kingdom", 20.34, 1, 6), FINAL_RANKING[1]]


def test_a_new_checkpoint_is_refused_on_an_old_output(spark, tmp_path, inbox, target):
    drop(inbox, "0.csv", DROP_FILES[0])
    ingest.start_raw_ingest(watch_folder(spark, str(inbox)), target).wait()
    mixed = StreamTarget(target.output, f"{tmp_path}/new-progress", drain=True)
    with pytest.raises(FileExistsError, match="another checkpoint"):
        ingest.start_raw_ingest(watch_folder(spark, str(inbox)), mixed)


def test_a_late_line_joins_two_sessions(spark, inbox, target):
    def send(line_id, time):
        sale = make_line(
            line_id=line_id, invoice_no=str(line_id), invoice_date=f"2024-01-01 {time}"
        )
        pq.write_table(
            make_arrow_table([sale], SCHEMAS["feed_lines"]),
            inbox / f"{line_id}.parquet",
        )
        stored = sessions.start_order_sessions(
            read_enriched_feed(spark, inbox), target
        ).wait()
        return sorted(
            (f"{row.session_start:%H:%M}", row.orders) for row in stored.collect()
        )

    assert send(1, "11:00:00") == [("11:00", 1)]
    assert send(2, "10:00:00") == [("10:00", 1), ("11:00", 1)]
    assert send(3, "11:30:01") == [("10:00", 1), ("11:00", 1), ("11:30", 1)]
    assert send(4, "10:30:00") == [("10:00", 3), ("11:30", 1)]


def test_a_flood_of_one_line_over_many_files_counts_once(spark, inbox, target):
    for number in range(6):
        flood = make_arrow_table([make_line(line_id=7)] * 500, SCHEMAS["feed_lines"])
        pq.write_table(flood, inbox / f"{number}.parquet")
    orders = totals.start_order_totals(
        read_enriched_feed(spark, inbox, max_files=4), target
    ).wait()
    assert collect_tuples(orders.select("invoice_no", "line_count")) == [("1", 1)]


def test_the_limit_on_files_sets_the_batches(spark, inbox, target):
    for number, records in enumerate(DROP_FILES):
        drop(inbox, f"{number}.csv", records)
    stored = ingest.start_raw_ingest(
        watch_folder(spark, str(inbox), max_files=2), target
    ).wait()
    assert sorted(row.file_name for row in stored.collect()) == [
        "0.csv",
        "1.csv",
        "1.csv",
        "2.csv",
    ]
    assert len(list(Path(target.checkpoint).glob("*/commits/[0-9]"))) == 2


def test_one_failing_query_stops_the_whole_job(
    spark, tmp_path, awkward_dir, monkeypatch
):
    def fail(*_):
        raise OSError("storage lost")

    monkeypatch.setattr(VersionedTable, "write", fail)
    endless = StreamTarget(f"{tmp_path}/output", f"{tmp_path}/progress")
    with pytest.raises(Exception, match="storage lost"):
        totals.start_hourly_revenue(
            inputs.read_feed_stream(spark, awkward_dir), endless
        ).wait()
    assert not spark.streams.active

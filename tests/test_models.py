"""Tests that models beat their baselines on held-out data and do not leak post-cutoff data."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from tests import accuracy
from tests.accuracy import query_sales
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_df,
    make_line,
    make_sales_df,
    collect_tuples,
    write_tables,
)
from tillroll.models import (
    anomalies,
    categories,
    customer_value,
    evaluation,
    forecasts,
    risk,
    segments,
)
from tillroll.models.recommendations import product_recommendations
from tillroll.operators.cleaning import enrich
from tillroll.operators.ranking import top_per_group
from tillroll.plans import predictions
from tillroll.session import overridden


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    customers = predictions.customer_clusters(spark, sample_dir).toPandas()
    unexplained_variance, nearest_centroid_rate = accuracy.cluster_quality(customers)
    assert unexplained_variance <= 0.45 and nearest_centroid_rate >= 0.95
    assert sorted(customers.cluster.unique()) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("quantities", "clusters"),
    [([5], [0]), ([5, 5], [0, 0]), ([1, 90], [0, 1]), ([1, 1, 90], [0, 0, 1])],
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(
    spark, quantities, clusters
):
    sales_df = make_sales_df(
        spark,
        [
            make_line(customer_id=n, quantity=units)
            for n, units in enumerate(quantities)
        ],
    )
    assert [
        row.cluster for row in sorted(segments.customer_clusters(sales_df).collect())
    ] == clusters


def test_churn_and_spend_models_meet_ranking_thresholds(spark, sample_dir):
    churn = predictions.churn_scores(spark, sample_dir).toPandas()
    assert churn.churn_probability.between(0, 1).all()
    assert accuracy.area_under_curve(churn.churn_probability, churn.churned) >= 0.75
    spend = predictions.customer_spend_forecast(spark, sample_dir).toPandas()
    assert spend.predicted_revenue.min() >= 0
    assert spend.predicted_revenue.rank().corr(spend.actual_revenue.rank()) >= 0.35
    assert 1 / 3 <= spend.predicted_revenue.sum() / spend.actual_revenue.sum() <= 3


def test_label_window_spans_ninety_days_from_cutoff(spark):
    boundaries = [
        "2024-11-30 23:59:59",
        "2024-12-01 00:00:00",
        "2025-02-28 23:59:59",
        "2025-03-01 00:00:00",
        None,
    ]
    rows = [
        make_line(customer_id=n, invoice_date=t)
        for n, ts in enumerate(boundaries)
        for t in (ts, boundaries[0])
    ]
    sales_df = make_sales_df(
        spark,
        [
            *rows,
            make_line(customer_id=9, invoice_date=boundaries[1]),
            make_line(customer_id=None),
        ],
    )
    churn_df = customer_value.churn_scores(sales_df, date(2024, 12, 1))
    assert [row.churned for row in sorted(churn_df.collect())] == [
        True,
        False,
        False,
        True,
        True,
    ]
    spend_df = customer_value.spend_forecast(sales_df, date(2024, 12, 1))
    assert [row.actual_revenue for row in sorted(spend_df.collect())] == [0, 1, 1, 0, 0]


def test_forecasts_beat_naive_baselines(spark, sample_dir):
    demand = predictions.product_demand_forecast(spark, sample_dir).toPandas()
    error, *baseline = accuracy.demand_errors(demand, sample_dir)
    assert demand.forecast_units.min() >= 0 and error < min(baseline)
    revenue = predictions.daily_revenue_forecast(spark, sample_dir).toPandas()
    error, baseline = accuracy.revenue_errors(revenue, sample_dir)
    assert revenue.forecast_revenue.min() >= 0 and error < baseline


def test_demand_actuals_cover_every_known_product_and_week(spark, data_dir):
    expected = query_sales(
        data_dir,
        """SELECT stock_code, week, coalesce(sum(quantity) FILTER (sale_date - week BETWEEN 0 AND 6), 0)
           FROM (SELECT *, DATE '2025-01-27' + unnest([0, 7, 14, 21]) AS week FROM sales)
           GROUP BY stock_code, week HAVING min(ts) < '2025-01-27'""",
    )
    demand_df = predictions.product_demand_forecast(spark, data_dir)
    assert_same_rows(collect_tuples(demand_df.drop("forecast_units")), expected)


def test_forecast_learns_weekly_seasonality_despite_spike_and_outlier_date(spark):
    days = [datetime(2023, 1, 2, 10) + timedelta(n) for n in range(784)]
    rows = [
        make_line(invoice_date=str(day), quantity=10 * (5 - day.weekday()))
        for day in days
    ]
    rows += [make_line(quantity=10**6), make_line(invoice_date="1970-01-01 00:00:00")]
    sales_df = make_sales_df(spark, rows)
    cutoff = date(2025, 1, 27)
    forecast = forecasts.daily_revenue_forecast(
        sales_df, cutoff, spike_factor=4, skip_gaps=True
    ).collect()
    assert sorted(row.sale_date for row in forecast) == [
        day.date() for day in days[-28:]
    ]
    for row in forecast:
        assert row.actual_revenue == max(0, 10 * (5 - row.sale_date.weekday()))
        assert row.forecast_revenue == pytest.approx(row.actual_revenue, rel=0.2, abs=1)


@pytest.mark.parametrize("history_days", [60, 360, 370, 1_500])
def test_forecast_learns_weekly_seasonality_across_history_lengths(spark, history_days):
    days = [datetime(2025, 1, 27, 10) + timedelta(n) for n in range(-history_days, 28)]
    rows = [
        make_line(invoice_date=str(day), quantity=10 * (5 - day.weekday()))
        for day in days
    ]
    for row in forecasts.daily_revenue_forecast(
        make_sales_df(spark, rows), date(2025, 1, 27)
    ).collect():
        assert row.forecast_revenue == pytest.approx(row.actual_revenue, rel=0.1, abs=1)


def test_scorecard_matches_per_model_metrics(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = {}
    for model in (predictions.churn_scores, predictions.cancellation_risk):
        *_, (_, predicted), (_, labels) = model(spark, data_dir).toPandas().items()
        expected[model.__name__, "area_under_curve"] = accuracy.area_under_curve(
            predicted, labels
        )
        expected[model.__name__, "predicted_over_actual"] = (
            predicted.sum() / labels.sum()
        )
    for name in (
        "customer_spend_forecast",
        "product_demand_forecast",
        "daily_revenue_forecast",
    ):
        *_, (_, predicted), (_, actual) = (
            getattr(predictions, name)(spark, data_dir).toPandas().items()
        )
        expected[name, "rank_correlation"] = predicted.rank().corr(actual.rank())
        expected[name, "error_over_actual"] = (
            predicted - actual
        ).abs().sum() / actual.sum()
        expected[name, "predicted_over_actual"] = predicted.sum() / actual.sum()
    scorecard = predictions.model_scorecard(spark, data_dir).collect()
    assert {
        (model, metric): value for model, metric, value in scorecard
    } == pytest.approx(expected)


def test_cancellation_risk_meets_auc_threshold(spark, sample_dir):
    scored = predictions.cancellation_risk(spark, sample_dir).toPandas()
    assert scored.risk.between(0, 1).all()
    assert accuracy.area_under_curve(scored.risk, scored.cancelled) >= 0.6


def test_cancellation_labels_match_reference_sql(spark, data_dir):
    expected = query_sales(
        data_dir,
        """SELECT invoice_no, customer_id, stock_code,
             EXISTS (FROM lines c WHERE is_cancellation AND c.customer_id = p.customer_id
                     AND c.stock_code = p.stock_code AND c.ts BETWEEN t AND t + INTERVAL 720 HOURS)
           FROM (SELECT invoice_no, customer_id, stock_code, min(ts) AS t FROM sales GROUP BY ALL) p
           WHERE customer_id NOT NULL AND t::DATE BETWEEN '2024-12-01' AND '2025-01-28'""",
    )
    assert_same_rows(
        collect_tuples(predictions.cancellation_risk(spark, data_dir).drop("risk")),
        expected,
    )


def test_cancellation_window_is_exactly_thirty_days(spark):
    boundaries = [
        "2024-01-01 09:59:59",
        "2024-01-01 10:00:00",
        "2024-01-31 10:00:00",
        "2024-01-31 10:00:01",
    ]
    rows = [make_line(customer_id=n, quantity=n + 1) for n in range(4)]
    rows += [
        make_line(customer_id=n, invoice_no="C2", invoice_date=ts)
        for n, ts in enumerate(boundaries)
    ]
    day = date(2024, 1, 1)
    scored = sorted(
        risk.cancellation_risk(enrich(make_df(spark, rows)), day, day).collect()
    )
    assert [row.cancelled for row in scored] == [False, True, True, False]
    assert 0 < scored[0].risk < scored[3].risk < 1


def test_recommendations_are_novel_diverse_and_no_worse_than_popularity_baseline(
    spark, sample_dir
):
    recs = predictions.product_recommendations(spark, sample_dir).toPandas()
    rec_pairs = set(zip(recs.customer_id, recs.stock_code))
    train_pairs, holdout_pairs = (
        accuracy.purchases(sample_dir, f"ts {op} '2024-12-01'") for op in ("<", ">=")
    )
    baseline = accuracy.popularity_baseline(train_pairs)
    assert len(rec_pairs) == len(recs) == len(baseline) and not rec_pairs & train_pairs
    assert len(rec_pairs & holdout_pairs) >= len(baseline & holdout_pairs)
    assert len({code for _, code in rec_pairs}) > len({code for _, code in baseline})
    assert (
        recs.sort_values("position")
        .groupby("customer_id")
        .score.is_monotonic_decreasing.all()
    )


def test_co_purchased_product_outranks_more_popular_product(spark):
    baskets = [["pot", "lid"]] * 3 + [["mug"]] * 6 + [["pot"], ["pot", "lid", "mug"]]
    rows = [
        make_line(invoice_no=str(n), customer_id=n, stock_code=c)
        for n, b in enumerate(baskets)
        for c in b
    ]
    recs_df = product_recommendations(make_sales_df(spark, rows), date(2025, 1, 1))
    assert sorted(collect_tuples(recs_df.where("customer_id >= 9").drop("score"))) == [
        (9, 1, "lid"),
        (9, 2, "mug"),
    ]


@pytest.mark.parametrize(("limits", "shards"), [({}, 1), ({"codes_per_shard": 6}, 3)])
def test_recommendations_match_exact_top_n_and_prune_before_ranking(
    spark, monkeypatch, limits, shards
):
    candidate_counts = []

    def spy_top_per_group(df, *args):
        candidate_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(
        "tillroll.models.recommendations.top_per_group", spy_top_per_group
    )
    rng = random.Random(8)
    codes = [str(n) for n in range(60)]
    orders = [(n % 100, rng.sample(codes, 6)) for n in range(300)] + [
        (100, ["rare"]),
        (101, codes),
    ]
    rows = [
        make_line(invoice_no=str(n), customer_id=customer, stock_code=code)
        for n, (customer, basket) in enumerate(orders)
        for code in basket
    ]
    recs_df = product_recommendations(
        make_sales_df(spark, rows), date(2025, 1, 1), n=3, **limits
    )

    item_counts = Counter(code for _, basket in orders for code in basket)
    pair_counts = Counter(
        pair for _, basket in orders for pair in permutations(basket, 2)
    )
    confidences = {
        (a, b): n / item_counts[a] for (a, b), n in pair_counts.items() if n >= 3
    }
    rules = {
        pair: int(confidence * 1_000)
        for pair, confidence in confidences.items()
        if confidence >= 0.1
    }
    purchase_counts = Counter(
        (customer, code) for customer, basket in orders for code in basket
    )
    buyer_counts = Counter(code for _, code in purchase_counts)
    expected = []
    for customer in range(102):
        history = {
            code: n for (buyer, code), n in purchase_counts.items() if buyer == customer
        }
        affinity = {
            b: sum(n * rules.get((a, b), 0) for a, n in history.items())
            for b in item_counts
            if b not in history
        }
        scores = {
            b: buyer_counts[b] / 102 + 10 * (weight / 1_000 / sum(history.values()))
            for b, weight in affinity.items()
        }
        top_recs = sorted(scores.items(), key=lambda rec: (-rec[1], rec[0]))[:3]
        expected += [
            (customer, position, *rec) for position, rec in enumerate(top_recs, 1)
        ]
    assert sorted(collect_tuples(recs_df)) == expected
    assert candidate_counts[0] <= 2 * shards * len(expected)


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (predictions.churn_scores, predictions.QUARTER_CUTOFF, "churned"),
        (
            predictions.customer_spend_forecast,
            predictions.QUARTER_CUTOFF,
            "actual_revenue",
        ),
        (predictions.product_recommendations, predictions.QUARTER_CUTOFF, "nothing"),
        (predictions.cancellation_risk, predictions.QUARTER_CUTOFF, "cancelled"),
        (
            predictions.product_demand_forecast,
            predictions.FOUR_WEEK_CUTOFF,
            "actual_units",
        ),
        (
            predictions.daily_revenue_forecast,
            predictions.FOUR_WEEK_CUTOFF,
            "actual_revenue",
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, data_root, tmp_path, query, cutoff, outcome
):
    data_dir = data_root / "sf0.001"
    history_rows = pq.read_table(data_dir / "invoice_lines.parquet").to_pylist()
    # From the cutoff on, keep only complete orders with even invoice numbers and drop cancellations.
    filtered_rows = [
        row
        for row in reversed(history_rows)
        if (row["invoice_date"] or "") < str(cutoff)
        or (
            (invoice_no := (row["invoice_no"] or "").strip()).isdigit()
            and int(invoice_no) % 2 == 0
        )
    ]
    assert len(filtered_rows) < len(history_rows)
    actual = collect_tuples(
        query(spark, write_tables(tmp_path, invoice_lines=filtered_rows)).drop(outcome)
    )
    assert actual and set(actual) <= set(
        collect_tuples(query(spark, str(data_dir)).drop(outcome))
    )


def test_distributed_metrics_match_pandas_with_ties(spark):
    rng = random.Random(3)
    scores = [rng.randrange(20) / 20 for _ in range(500)]
    rows = [(score, rng.randint(1, 4) * (rng.random() < score)) for score in scores]
    df = make_df(spark, rows, "guess double, actual bigint").selectExpr(
        "*", "actual > 0 AS happened"
    )
    pdf = df.toPandas()
    with overridden(spark, LARGE_SCALE_CONF):
        classifier_metrics = dict(
            collect_tuples(evaluation.classifier_metrics(df, "guess", "happened"))
        )
        forecast_metrics = dict(
            collect_tuples(evaluation.forecast_metrics(df, "guess", "actual"))
        )
    assert classifier_metrics == pytest.approx(
        {
            "area_under_curve": accuracy.area_under_curve(pdf.guess, pdf.happened),
            "predicted_over_actual": pdf.guess.sum() / pdf.happened.sum(),
        }
    )
    assert forecast_metrics == pytest.approx(
        {
            "rank_correlation": pdf.guess.rank().corr(pdf.actual.rank()),
            "error_over_actual": (pdf.guess - pdf.actual).abs().sum()
            / pdf.actual.sum(),
            "predicted_over_actual": pdf.guess.sum() / pdf.actual.sum(),
        }
    )


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = random.Random(0)

    def make_order(
        invoice_no, customer_id, hour=10, units=6, price=2.0, codes="ABCDEFGH"
    ):
        invoice_date = f"2024-01-05 {hour:02}:{rng.randrange(60):02}:00"
        order_fields = {
            "invoice_no": invoice_no,
            "customer_id": customer_id,
            "invoice_date": invoice_date,
        }
        return [
            make_line(
                **order_fields,
                stock_code=code,
                quantity=units + rng.randrange(3),
                unit_price=price,
            )
            for code in rng.sample(codes, rng.randint(3, 5))
        ]

    rows = [
        row
        for n in range(600)
        for row in make_order(str(n), n % 10, price=rng.choice([1.9, 2.0]))
    ]
    rows += [row for n in range(60) for row in make_order(f"habit {n}", 99, units=600)]
    rows += make_order("bulk", 1, units=600) + make_order("price", None, price=0.5)
    rows += make_order("timing", 2, hour=3) + make_order("novelty", 3, codes="VWXYZ")
    scored = sorted(
        anomalies.unusual_orders(make_sales_df(spark, rows)).collect(),
        key=lambda row: -row.score,
    )
    reasons = {row.invoice_no: row.main_reason for row in scored if row.needs_review}
    assert reasons.pop("bulk") in {"bulk", "value"}
    assert reasons == {"price": "price", "timing": "timing", "novelty": "novelty"}


def test_categories_use_head_nouns_and_ignore_modifiers(spark):
    expected = {
        "RED SPOTTY TEA TOWEL": "Tea Towel",
        "blue tea towel, boxed": "Tea Towel",
        "STRIPY TEA TOWEL IN RED": "Tea Towel",
        "GREEN TEA TOWEL MINI": "Tea Towel",
        "PLAIN TEA TOWEL WITH MUG": "Tea Towel",
        'RED MUG 9"': "Mug",
        "BLUE SPOTTY MUG PACK/6": "Mug",
        "GREEN MUG": "Mug",
        "PINK MUG": "Mug",
        "RED MUG MINI": "Mug",
        "BLUE MUG MINI": "Mug",
        "GIFT SET, LARGE MUG": "Mug",
        "POSTAGE": "Other",
        None: "Other",
    }
    rows = [
        make_line(stock_code=str(n), description=description)
        for n, description in enumerate(expected)
    ]
    actual = categories.product_categories(make_sales_df(spark, rows)).collect()
    assert {row.description: row.category for row in actual} == expected
    assert {row.category: row.category_revenue for row in actual} == {
        "Tea Towel": 5,
        "Mug": 7,
        "Other": 2,
    }

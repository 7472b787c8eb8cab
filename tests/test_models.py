"""Test model accuracy on held-out sample data and recovery of known effects from synthetic data."""

from collections import defaultdict
from datetime import date, timedelta
from math import lgamma

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storetally.functions.clock import DayRange
from storetally.models import (
    campaign_lift,
    cart_rates,
    hourly_traffic,
    segments,
    visit_scores,
)
from storetally.models.product_types import infer_product_types
from storetally.operators.facts import hourly_session_totals
from storetally.operators.scope import Scope
from storetally.operators.visits import filter_counted_visits, with_local_time
from storetally.plans import maintenance, steps
from storetally.queries import estimates
from storetally.sinks.tables import HOURLY_SUMMARY
from tests.comparison import run_reference_sql
from tests.rows import (
    BOLT,
    RING,
    TODAY,
    YESTERDAY,
    assert_rows,
    at,
    inputs,
    line,
    mapping_row,
    collect_rows,
    table,
    visit,
)

DATE_RANGE = DayRange(date(2025, 10, 6), date(2025, 11, 2))
DAYS = [DATE_RANGE.start + timedelta(days=offset) for offset in range(len(DATE_RANGE))]


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_cart_propensity_meets_auc_threshold_and_is_calibrated(spark, sample):
    scored_pdf = estimates.cart_propensity(spark, sample).toPandas()
    holdout_sql = "SELECT brand, session_id FROM visits WHERE human_or_bot_session = 'human' AND date >= '2025-11-01'"
    assert sorted(zip(scored_pdf.brand, scored_pdf.session_id)) == sorted(
        run_reference_sql(sample, holdout_sql)
    )
    assert scored_pdf.cart_probability.between(0, 1).all()
    assert area_under_roc(scored_pdf.added_to_cart, scored_pdf.cart_probability) >= 0.66
    assert scored_pdf.cart_probability.mean() == pytest.approx(
        scored_pdf.added_to_cart.mean(), abs=0.03
    )


def test_bot_scores_separate_held_out_bots_from_humans(spark, sample):
    scored_pdf = estimates.score_unclassified_visits(spark, sample).toPandas()
    labeled_pdf = scored_pdf.dropna()
    assert (
        len(labeled_pdf) < len(scored_pdf)
        and scored_pdf.bot_probability.between(0, 1).all()
    )
    assert area_under_roc(labeled_pdf.is_bot, labeled_pdf.bot_probability) >= 0.8


def test_cart_propensity_has_no_label_leakage(spark):
    train_visits = [
        visit(path, at(YESTERDAY), cart=path == RING)
        for path in (RING, BOLT)
        for _ in range(50)
    ]
    holdout_visits = [
        visit(path, cart=cart) for path in (RING, BOLT, None) for cart in (True, None)
    ]
    visits_df = with_local_time(
        table(spark, "store_sessions", train_visits + holdout_visits)
    )
    scores = dict(
        collect_rows(
            visit_scores.predict_cart_propensity(visits_df, TODAY),
            "session_id",
            "cart_probability",
        )
    )
    with_cart, without_cart = (
        [scores[row["session_id"]] for row in holdout_visits[offset::2]]
        for offset in (0, 1)
    )
    assert with_cart == without_cart
    assert with_cart[0] > with_cart[2] > with_cart[1]


def test_unclassified_visits_get_bot_score_regardless_of_date(spark):
    referrers = {"bot": None, "human": "web"}
    past_visits = [
        visit(started=at(YESTERDAY), human_or_bot_session=label, referrer_name=referrer)
        for label, referrer in [*referrers.items()] * 80
        + [(None, None), ("Human", "web"), ("", "never seen")]
    ]
    scored_df = visit_scores.predict_bot_scores(
        with_local_time(table(spark, "store_sessions", past_visits * 2)), TODAY
    )
    labels, probabilities = zip(
        *collect_rows(scored_df.orderBy("session_id"), "is_bot", "bot_probability")
    )
    assert labels == (None, None, None)
    assert probabilities[0] > 0.7 > probabilities[2] > 0.3 > probabilities[1]


def test_product_type_accuracy_on_held_out_products(spark, sample):
    holdout_pdf = (
        estimates.infer_product_type(spark, sample)
        .toPandas()
        .dropna(subset="known_type")
    )
    assert len(holdout_pdf) >= 100
    assert (holdout_pdf.predicted_type == holdout_pdf.known_type).mean() >= 0.65


def test_every_unlabeled_product_gets_known_type(spark):
    labeled = {
        "Red Mug": "Kitchen",
        "Blue Mug": "Kitchen",
        "Old Mug": "Kitchen",
        "Red Hat": "Hats",
        "Blue Hat": "Hats",
    }
    unlabeled = {"GREEN HAT": "Unknown", None: None, "???": ""}
    products = enumerate((labeled | unlabeled).items())
    mapping = [
        mapping_row(i, f"/{i}", title, product_type=label)
        for i, (title, label) in products
    ]
    predictions_df = infer_product_types(table(spark, "product_mapping", mapping))
    assert_rows(
        predictions_df,
        "product_id predicted_type",
        [(5, "Hats"), (6, "Kitchen"), (7, "Kitchen")],
    )


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample):
    forecast_pdf = estimates.forecast_hourly_sessions(spark, sample).toPandas()
    train_mean_sql = "SELECT brand, count(*) / 840 FROM visits WHERE date BETWEEN '2025-10-01' AND '2025-11-04' GROUP BY 1"
    means = dict(run_reference_sql(sample, train_mean_sql))
    assert forecast_pdf.groupby("brand").size().to_dict() == dict.fromkeys(means, 168)
    assert (forecast_pdf.forecast >= 0).all()
    predictions = (
        forecast_pdf.forecast,
        forecast_pdf.last_week_sessions,
        forecast_pdf.brand.map(means),
    )
    model_sse, *baseline_sses = (
        ((predicted - forecast_pdf.sessions) ** 2).sum() for predicted in predictions
    )
    assert model_sse <= 0.9 * min(baseline_sses)


def test_forecast_has_no_leakage_from_target_week(spark):
    visits = [visit(started=at(day, 9)) for day in DAYS for _ in range(3)]
    future_visits = [
        visit(started=at(DATE_RANGE.end + timedelta(days=1), 20)) for _ in range(500)
    ]
    forecast_df = hourly_traffic.forecast_week(
        filter_counted_visits(table(spark, "store_sessions", visits + future_visits)),
        DATE_RANGE,
    )
    assert_rows(forecast_df.where("forecast > 0"), "hour forecast", [(9, 3.0)] * 7)


def test_segments_are_compact_and_converged(spark, sample):
    products_pdf = (
        estimates.segment_products(spark, sample)
        .withColumn("size", F.log("sessions"))
        .toPandas()
    )
    reference_sql = """
        SELECT brand, catalog_id, count(*), count(*) FILTER (added_to_cart) / count(*),
            count(*) FILTER (utm_campaign <> '') / count(*)
        FROM product_visits GROUP BY ALL HAVING count(*) >= 20"""
    assert sorted(row[:5] for row in products_pdf.itertuples(index=False)) == sorted(
        run_reference_sql(sample, reference_sql)
    )
    features = products_pdf[["cart_share", "campaign_share", "size"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(products_pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == products_pdf.segment).mean() >= 0.95
    assert (
        distances[products_pdf.index, products_pdf.segment].sum()
        <= 0.5 * (features.to_numpy() ** 2).sum()
    )


def test_identical_products_share_segment_with_fewer_distinct_points_than_clusters(
    spark,
):
    carts = {1: True, 2: True, 3: None, 4: None}
    visits = [
        visit(f"/{product}", cart=carts[product])
        for product in carts
        for _ in range(20)
    ] + [visit("/5")] * 20
    input_tables = inputs(
        spark,
        store_sessions=visits,
        product_mapping=[mapping_row(n, f"/{n}") for n in range(1, 6)],
    )
    segments_df = segments.segment_products(
        input_tables.store_sessions, input_tables.product_mapping
    )
    segment_by_product = dict(collect_rows(segments_df, "product_id", "segment"))
    assert segment_by_product.keys() == carts.keys()
    assert (
        segment_by_product[1]
        == segment_by_product[2]
        != segment_by_product[3]
        == segment_by_product[4]
    )


def test_smoothing_preserves_rate_of_brands_that_always_or_never_convert(spark):
    carts = {"always": [True] * 4, "never": [None] * 4, "split": [True, False] * 20}
    input_tables = inputs(
        spark,
        store_sessions=[
            visit(f"/{n % 2}", cart=cart, brand=tag)
            for tag in carts
            for n, cart in enumerate(carts[tag])
        ],
        product_mapping=[
            mapping_row(n, f"/{n}", brand=tag) for tag in carts for n in (0, 1)
        ],
    )
    smoothed_df = cart_rates.smoothed_cart_rates(
        input_tables.store_sessions, input_tables.product_mapping
    )
    expected = [("always", 1.0), ("never", 0.0)] * 2 + [
        ("split", 20.5 / 21),
        ("split", 0.5 / 21),
    ]
    assert_rows(smoothed_df, "brand smoothed_rate", expected)


def test_prior_strength_maximizes_likelihood(spark, sample):
    def log_likelihood(products, strength):
        alpha = strength * products[0].brand_rate
        beta = strength * (1 - products[0].brand_rate)
        log_normalizer = lgamma(alpha) + lgamma(beta) - lgamma(strength)
        return sum(
            lgamma(alpha + row.carts)
            + lgamma(beta + row.sessions - row.carts)
            - lgamma(strength + row.sessions)
            for row in products
        ) - log_normalizer * len(products)

    products_by_brand = defaultdict(list)
    for row in estimates.smoothed_cart_rate(spark, sample).collect():
        products_by_brand[row.brand, row.prior_strength].append(row)
        prior_carts = row.prior_strength * row.brand_rate
        assert row.smoothed_rate == pytest.approx(
            (row.carts + prior_carts) / (row.sessions + row.prior_strength)
        )
    for (_, strength), products in products_by_brand.items():
        max_log_likelihood = max(
            log_likelihood(products, candidate)
            for candidate in np.geomspace(1, 10_000, 400)
        )
        assert (
            1 <= strength <= 10_000
            and log_likelihood(products, strength) >= max_log_likelihood - 0.001
        )


def test_adjustment_corrects_outage_and_spike_but_keeps_real_surge(spark, warehouse):
    outage = [(DAYS[9], 23), (DAYS[10], 0), (DAYS[10], 1)]
    spike = (DAYS[15], 14)
    surge = (DAYS[20], 14)
    baseline = {(day, hour): 10 for day in DAYS for hour in range(24)}
    visit_counts = baseline | dict.fromkeys(outage, 0) | {spike: 200, surge: 200}
    order_counts = dict.fromkeys(baseline, 1) | {surge: 20}
    input_tables = inputs(
        spark,
        store_sessions=[
            visit(started=at(*hour))
            for hour in visit_counts
            for _ in range(visit_counts[hour])
        ],
        order_lines=[
            line(str(order_id), created_dt=day, created_hr=hour)
            for day, hour in order_counts
            for order_id in range(order_counts[day, hour])
        ],
    )
    totals_df = hourly_session_totals(
        filter_counted_visits(input_tables.store_sessions)
    )
    steps.write_hourly_summary(
        warehouse, Scope.of_range(input_tables.brands, DATE_RANGE), totals_df
    )

    adjusted_df = maintenance.fill_adjusted_sessions(
        warehouse, input_tables.order_lines, DATE_RANGE
    ).where("adjustment IS NOT NULL")
    assert_rows(
        adjusted_df,
        "date hour adjustment",
        [(*hour, "outage") for hour in outage] + [(*spike, "spike")],
    )
    assert_rows(
        warehouse.read(HOURLY_SUMMARY),
        "date hour number_of_sessions adjusted_number_of_sessions",
        [
            (*hour, visit_counts[hour], 200 if hour == surge else 10)
            for hour in baseline
        ],
    )


def test_traffic_is_not_imputed_outside_active_period_or_for_future_hours(spark):
    hours = [(day, hour) for day in DAYS for hour in range(24)]
    now_index = 26 * 24 + 12
    active_hours = {
        "opens late": range(22 * 24, now_index),
        "closes early": range(10 * 24),
        "a": [*range(now_index), len(hours) - 1],
    }
    outages = {
        "opens late": range(570, 573),
        "closes early": range(100, 103),
        "a": range(300, 303),
    }
    rows = [
        (tag, *hour, 10 * (i in active_hours[tag] and i not in outages[tag]), 0)
        for tag in active_hours
        for i, hour in enumerate(hours)
    ]
    schema = "brand string, date date, hour int, number_of_sessions long, number_of_atc_sessions long"
    input_dfs = (spark.createDataFrame(rows, schema), table(spark, "order_lines", []))
    adjusted_df = hourly_traffic.adjust_summary(
        *input_dfs, DATE_RANGE, as_of=at(*hours[now_index])
    ).where("adjustment IS NOT NULL")
    expected = [(tag, *hours[i], "outage", 10) for tag in outages for i in outages[tag]]
    assert_rows(
        adjusted_df, "brand date hour adjustment adjusted_number_of_sessions", expected
    )


def test_lift_distinguishes_causal_effect_from_demand_confounding(spark):
    rng = np.random.default_rng(2)
    visits = []
    lines = []
    true_lift = 0
    for day in DAYS:
        demand = 3 if day.weekday() >= 5 else 1
        for product in range(1, 7):
            has_effect = product <= 3
            paid_visits = (
                int(rng.integers(20)) if has_effect else int(rng.poisson(8 * demand))
            )
            utm_campaigns = [None] * 10 * demand + [
                "sells" if has_effect else "rides"
            ] * paid_visits
            visits += [
                visit(f"/{product}", at(day), utm_campaign=name)
                for name in utm_campaigns
            ]
            true_lift += 4 * paid_visits * has_effect
            sales = 100 * demand + 4 * paid_visits * has_effect + rng.normal(0, 3)
            lines.append(
                line(
                    f"{day}/{product}", str(product), 1, round(sales, 2), created_dt=day
                )
            )
    mapping = [mapping_row(product, f"/{product}") for product in range(1, 7)]
    input_tables = inputs(
        spark, store_sessions=visits, order_lines=lines, product_mapping=mapping
    )

    input_dfs = (
        filter_counted_visits(input_tables.store_sessions),
        input_tables.product_mapping,
        input_tables.order_lines,
    )
    confounded, causal = (
        campaign_lift.incremental_sales(*input_dfs, DATE_RANGE)
        .orderBy("utm_campaign")
        .collect()
    )
    assert causal.incremental_sales == pytest.approx(true_lift, rel=0.05)
    assert (
        abs(confounded.incremental_sales)
        < 3 * confounded.standard_error
        < 0.1 * confounded.attributed_sales
    )


def test_standard_errors_are_calibrated_for_noisy_overlapping_campaigns(spark):
    rng = np.random.default_rng(5)
    visits = []
    lines = []
    mapping = []
    true_lift = defaultdict(float)
    for tag in map(str, range(30)):
        effects = rng.normal(2, 2, 6)
        for product in range(4):
            mapping.append(mapping_row(product, f"/{product}", brand=tag))
            campaigns = rng.choice(6, 3, replace=False).tolist()
            for day in DAYS:
                visit_campaigns = [
                    campaign
                    for campaign in campaigns
                    for _ in range(rng.poisson(4 * (rng.random() < 0.5)))
                ]
                utm_campaigns = [None] * 4 + list(map(str, visit_campaigns))
                visits += [
                    visit(f"/{product}", at(day), brand=tag, utm_campaign=name)
                    for name in utm_campaigns
                ]
                for campaign in visit_campaigns:
                    true_lift[tag, str(campaign)] += effects[campaign]
                sales = round(
                    30 + float(effects[visit_campaigns].sum()) + rng.normal(0, 15), 2
                )
                lines.append(
                    line(
                        f"{day}/{product}",
                        str(product),
                        1,
                        sales,
                        created_dt=day,
                        brand=tag,
                    )
                )
    input_tables = inputs(
        spark, store_sessions=visits, order_lines=lines, product_mapping=mapping
    )

    input_dfs = (
        filter_counted_visits(input_tables.store_sessions),
        input_tables.product_mapping,
        input_tables.order_lines,
    )
    lift_rows = campaign_lift.incremental_sales(*input_dfs, DATE_RANGE).collect()
    z_scores = [
        (row.incremental_sales - true_lift[row.brand, row.utm_campaign])
        / row.standard_error
        for row in lift_rows
    ]
    assert len(z_scores) > 150 and abs(np.mean(z_scores)) < 0.25
    assert 0.7 < np.std(z_scores) < 1.2 and np.mean(np.abs(z_scores) < 2) > 0.92

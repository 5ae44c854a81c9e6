"""Test approximations and graph algorithms against exact results, and models on held-out rides."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from farelake.models import amounts, anomalies, demand
from farelake.models.fleets import find_fleets
from farelake.models.flow_rank import rank_locations
from farelake.operators.components import connected_components
from farelake.queries import analytics
from farelake.queries.shared_sql import FEBRUARY, PICKUP_DATE, VALID_TRIP_CONDITION
from tests.building import INF, NAN, make_dataframe, make_trip, utc
from tests.comparing import assert_rows_equal, run_sql, to_tuples

VALID_FINITE_FILTER = (
    f"{VALID_TRIP_CONDITION} AND isfinite(total_amount) AND isfinite(trip_distance)"
)


@pytest.fixture(params=["odd_dir", "sample_dir", "larger_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "larger_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def make_metered_trip(ride_id, miles, **overrides):
    """Build a 12 mph trip with a total amount of 3 plus 4 per mile."""
    pickup_time = utc("2024-01-10 08:00")
    defaults = {
        "trip_distance": miles,
        "drop_time": pickup_time + timedelta(minutes=5 * miles),
        "total_amount": 3 + 4 * miles,
        "fare_amount": 1 + 4 * miles,
    }
    return make_trip(ride_id, **defaults | overrides)


def test_approx_distinct_cabs_and_drivers_are_within_five_percent(spark, any_dir):
    exact = run_sql(
        any_dir,
        f"""
        SELECT pickup_location_id, span, count(*), count(DISTINCT nullif(cab_number, '')),
            count(DISTINCT nullif(driver_license_number, ''))
        FROM (SELECT *, unnest([strftime({PICKUP_DATE}, '%Y-%m'), 'all']) AS span FROM taxi_trips)
        WHERE {VALID_TRIP_CONDITION} AND pickup_time IS NOT NULL GROUP BY ALL
        """,
    )
    exact = {row[:2]: row[2:] for row in to_tuples(exact)}
    approx_rows = to_tuples(analytics.approx_active_cabs(spark, any_dir))
    assert len(approx_rows) == len(exact)
    for location, period, ride_count, *estimates in approx_rows:
        assert ride_count == exact[location, period][0]
        assert estimates == pytest.approx(exact[location, period][1:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, any_dir):
    exact = run_sql(
        any_dir,
        "SELECT pickup_location_id, list(total_amount ORDER BY total_amount) "
        f"FROM taxi_trips WHERE {VALID_FINITE_FILTER} GROUP BY ALL",
    )
    exact = dict(to_tuples(exact))
    approx_rows = to_tuples(analytics.approx_amount_quantiles(spark, any_dir))
    assert len(approx_rows) == len(exact)
    for location, ride_count, *estimates in approx_rows:
        assert ride_count == len(exact[location]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * ride_count), 1)
            assert (
                estimate
                in exact[location][
                    min_rank - 1 : math.ceil((quantile + 0.002) * ride_count)
                ]
            )


@pytest.mark.parametrize(
    "routes",
    [
        [(1, 2), (2, 1), (2, 1), (2, 3), (3, 3)],
        [(1, 2), (1, 3), (1, 3), (4, 1), (5, 5)],
        [],
    ],
    ids=["no dead end", "dead ends", "no rides"],
)
def test_location_pagerank_matches_dense_power_iteration(spark, routes):
    location_ids = sorted({location for route in routes for location in route})
    adjacency = np.zeros((len(location_ids), len(location_ids)))
    for origin, destination in routes:
        adjacency[location_ids.index(origin), location_ids.index(destination)] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = uniform = np.ones(len(location_ids)) / len(location_ids)
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    invalid_routes = [(0, 1), (1, None), (-1, 9)]
    rows = [
        make_trip(pickup_location_id=src, drop_location_id=dst)
        for src, dst in routes + invalid_routes
    ]
    assert_rows_equal(
        rank_locations(make_dataframe(spark, rows)), zip(location_ids, scores.tolist())
    )


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(500, 600)),
        (900, 900),
    ]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, ["left", "right"])
    )
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(200)),
        list(range(500, 600)),
    ]


def test_cabs_without_shared_drivers_form_separate_fleets(spark):
    cab_driver_pairs = [
        ("A", "B"),
        ("A", "C"),
        ("B", "A"),
        ("B", ""),
        ("C", ""),
        ("C", None),
        ("", "A"),
    ]
    rows = [
        make_trip(cab_number=cab, driver_license_number=driver)
        for cab, driver in cab_driver_pairs
    ]
    assert_rows_equal(
        find_fleets(make_dataframe(spark, rows)), [("A", "A", 1, 2), ("B", "B", 1, 1)]
    )


def test_amount_model_outperforms_median_baseline_on_holdout(spark, realistic_dir):
    ((median, holdout_count),) = to_tuples(
        run_sql(
            realistic_dir,
            f"""
            SELECT median(total_amount) FILTER ({VALID_FINITE_FILTER} AND pickup_time < {FEBRUARY}),
                count(*) FILTER (trip_distance > 0 AND pickup_time >= {FEBRUARY})
            FROM taxi_trips
            """,
        )
    )
    predictions_pdf = analytics.trip_amount_model(spark, realistic_dir).toPandas()
    assert (
        len(predictions_pdf) == holdout_count
        and np.isfinite(predictions_pdf.predicted_amount).all()
    )
    eval_pdf = predictions_pdf[predictions_pdf.total_amount > 0]
    median_abs_error = (
        (eval_pdf.predicted_amount - eval_pdf.total_amount).abs().median()
    )
    assert median_abs_error < 0.25 * (eval_pdf.total_amount - median).abs().median()


def test_amount_model_ignores_outliers_and_handles_edge_cases(spark):
    rides = [make_metered_trip(ride_id, 0.5 + ride_id / 10) for ride_id in range(60)]
    outliers = [
        {"total_amount": 1e300},
        {"total_amount": NAN},
        {"trip_distance": 300.0},
    ]
    model = amounts.train(
        make_dataframe(
            spark,
            rides + [make_metered_trip(99, 3.0, **outlier) for outlier in outliers],
        )
    )
    edge_cases = [
        make_metered_trip(1, 3.0, total_amount=None, fare_amount=1e9),
        make_metered_trip(
            2, 3.0, ratecode_id=77, payment_type=None, drop_time=None, pickup_time=None
        ),
        make_metered_trip(3, 3.0, trip_distance=1.7e308),
        make_metered_trip(4, 3.0, trip_distance=INF),
    ]
    predictions = amounts.predict(model, make_dataframe(spark, edge_cases)).select(
        "ride_id", "predicted_amount"
    )
    predictions = dict(predictions.collect())
    assert predictions.keys() == {1, 2, 3} and all(
        map(math.isfinite, predictions.values())
    )
    assert predictions[1] == pytest.approx(15.0, abs=0.1)


def test_amount_model_trains_and_predicts_on_long_distance_rides(spark):
    rides = [make_metered_trip(ride_id, 400.0 + 10 * ride_id) for ride_id in range(60)]
    model = amounts.train(make_dataframe(spark, rides))
    predictions_df = amounts.predict(
        model, make_dataframe(spark, [make_metered_trip(1, 2_000.0)])
    )
    assert predictions_df.first().predicted_amount == pytest.approx(8_003, rel=0.01)


def test_forecast_outperforms_seasonal_naive_baseline(spark, realistic_dir):
    pickups_sql = f"SELECT pickup_location_id, {PICKUP_DATE} FROM taxi_trips WHERE {VALID_TRIP_CONDITION}"
    ride_counts = Counter(to_tuples(run_sql(realistic_dir, pickups_sql)))
    train_start = date(2023, 12, 1)
    train_end = date(2024, 2, 15)
    train_locations = {
        location
        for location, day in ride_counts
        if day and train_start <= day <= train_end
    } - {None}
    forecasts = to_tuples(analytics.zone_demand_forecast(spark, realistic_dir))
    assert sorted(row[:2] for row in forecasts) == [
        (location, train_end + timedelta(days=step))
        for location in sorted(train_locations)
        for step in range(1, 15)
    ]
    squared_error = naive_squared_error = 0
    for location, day, actual, forecast in forecasts:
        assert actual == ride_counts[location, day] and 0 <= forecast < INF
        same_weekday = train_end - timedelta(days=(train_end - day).days % 7)
        squared_error += (forecast - actual) ** 2
        naive_squared_error += (ride_counts[location, same_weekday] - actual) ** 2
    assert squared_error < 0.8 * naive_squared_error


def test_rides_after_training_window_do_not_affect_forecast(spark):
    def run_forecast(rows):
        forecast_df = demand.forecast_demand(
            make_dataframe(spark, rows), date(2024, 1, 1), date(2024, 1, 14)
        )
        return forecast_df.drop("actual_rides")

    train_rows = [make_trip(), make_trip(pickup_time=utc("2024-01-14 23:59:59"))]
    holdout_rows = [
        make_trip(pickup_time=utc("2024-01-15"), pickup_location_id=zone)
        for zone in (1, 1, 2)
    ]
    assert_rows_equal(
        run_forecast(train_rows + holdout_rows), to_tuples(run_forecast(train_rows))
    )
    assert run_forecast(holdout_rows).isEmpty()


def test_each_location_is_assigned_to_nearest_centroid(spark, any_dir):
    pickups = run_sql(
        any_dir,
        "SELECT pickup_location_id, hour(pickup_time) FROM taxi_trips "
        f"WHERE {VALID_TRIP_CONDITION} AND pickup_location_id IS NOT NULL AND pickup_time IS NOT NULL",
    )
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for location, hour in to_tuples(pickups):
        hourly_counts[location][hour] += 1
    clusters_pdf = analytics.zone_demand_clusters(spark, any_dir).toPandas()
    assert sorted(clusters_pdf.pickup_location_id) == sorted(hourly_counts)
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}

    counts = np.array(
        [hourly_counts[location] for location in clusters_pdf.pickup_location_id]
    )
    profiles = counts / clusters_pdf.total_rides.to_numpy()[:, None]
    centroids = np.array(
        [
            profiles[clusters_pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(profiles.sum(axis=1), 1)
    np.testing.assert_allclose(
        clusters_pdf.centre_distance, distances.min(axis=1), atol=1e-6
    )
    assigned_distances = distances[clusters_pdf.index, clusters_pdf.cluster_id]
    np.testing.assert_allclose(
        clusters_pdf.centre_distance, assigned_distances, atol=1e-9
    )


@pytest.mark.parametrize("hours", [[], [8, 8], [8, 8, 9]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours):
    rows = [
        make_trip(pickup_location_id=zone, pickup_time=utc(f"2024-01-10 {hour:02}:00"))
        for zone, hour in enumerate(hours)
    ]
    assignments = demand.cluster_locations(make_dataframe(spark, rows)).collect()
    assert {row.cluster_id for row in assignments} == set(range(len(set(hours))))
    assert [row.centre_distance for row in assignments] == [0.0] * len(hours)


def test_ranks_only_injected_anomalies_with_expected_reasons(spark):
    injected_anomalies = [
        ("price_per_mile", {"total_amount": 1500.0, "fare_amount": 1498.0}),
        ("speed", {"drop_time": utc("2024-01-10 07:00")}),
        ("speed", {"drop_time": utc("2024-01-11 08:15")}),
        ("total_against_charges", {"total_amount": 30.0}),
        ("total_against_charges", {"total_amount": 30.0}),
        ("total_against_charges", {"total_amount": NAN}),
        (
            "pickup_date",
            {"pickup_time": utc("2001-01-01"), "drop_time": utc("2001-01-01 00:15")},
        ),
    ]
    rows = [make_metered_trip(100 + i, 0.5 + i / 10) for i in range(80)]
    rows += [
        make_metered_trip(98, 3.0, drop_time=None, extra=None),
        make_metered_trip(99, 3.0, total_amount=-900.0),
    ]
    rows += [
        make_metered_trip(ride_id, 3.0, **overrides)
        for ride_id, (_, overrides) in enumerate(injected_anomalies)
    ]
    ranked_df = anomalies.find_suspicious(make_dataframe(spark, rows))
    assert_rows_equal(
        ranked_df.select("ride_id", "reason"),
        enumerate(reason for reason, _ in injected_anomalies),
    )
    ranks = to_tuples(ranked_df.select("anomaly_rank", "anomaly_score"))
    assert all(
        rank == 1 + sum(other > score for _, other in ranks) for rank, score in ranks
    )


def test_anomaly_ranks_match_exact_scores_overall_and_per_reason(spark):
    rng = random.Random(3)
    scores = [INF, INF, 5e300, 2_000.0, 1_500.0, 7.001, 7.002, *[9.0] * 300]
    scores += [6 + rng.expovariate(0.1) for _ in range(700)]
    rows = [(score, rng.choice("ab")) for score in scores]
    ranked_df = anomalies.rank_suspicious(
        spark.createDataFrame(rows, ["anomaly_score", "reason"])
    )

    def compute_rank(score, reasons):
        return 1 + sum(other > score and reason in reasons for other, reason in rows)

    assert_rows_equal(
        ranked_df,
        [
            (compute_rank(s, "ab"), compute_rank(s, reason), s, reason)
            for s, reason in rows
        ],
    )

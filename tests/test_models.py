"""Tests that compare the models with brute-force NumPy results and check their accuracy on held-out data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from closebell.functions import matrices
from closebell.models import comovement, forecasts
from closebell.models.return_series import build_return_series
from closebell.models.risk_profiles import FEATURES, cluster_by_risk
from closebell.models.sector_inference import accuracy, infer_sectors
from closebell.models.suspect_bars import score_bars
from closebell.operators.similarity import (
    LshParams,
    find_similar_pairs,
    find_spanning_edges,
)
from closebell.queries import learning
from closebell.queries.sql_parts import (
    BARS_CTE,
    TICKER_WINDOW,
    LAST_365_DAYS,
    LAST_400_DAYS,
    RETURNS_CTE,
)
from closebell.sources.warehouse import Tables
from tests.builders import (
    TODAY,
    ago,
    make_bar,
    bars,
    make_price_series,
    make_stock,
    stocks,
    make_volume_series,
    sorted_values,
    values,
)
from tests.comparison import assert_same_rows, connect_duckdb
from tests.planted_market import write_synthetic_market


@pytest.fixture(scope="module", params=["sample", "planted"])
def folder(request, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample"
        else write_synthetic_market(tmp_path_factory.mktemp("planted"))
    )


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(spark, folder)


@pytest.fixture(scope="module")
def market(tables):
    return build_return_series(tables.bars(), tables.stocks(), TODAY)


@pytest.fixture(scope="module")
def correlations(folder):
    """Return the exact pairwise correlation matrix of stock returns."""
    returns_pdf = (
        connect_duckdb(folder)
        .sql(
            f"WITH {BARS_CTE}, {RETURNS_CTE} SELECT * FROM returns WHERE {LAST_365_DAYS}"
        )
        .df()
    )
    wide_pdf = returns_pdf.pivot(index="trade_date", columns="ticker", values="r")
    wide_pdf = wide_pdf.loc[:, wide_pdf.count() >= 120].fillna(0)
    return wide_pdf.loc[:, wide_pdf.nunique() > 1].corr()


def get_expected_pairs(correlations):
    return {
        (a, b): value
        for (a, b), value in correlations.unstack().items()
        if a < b and value >= 0.8
    }


def test_lsh_has_high_recall_and_no_duplicates_regardless_of_block_size(
    market, correlations
):
    expected = get_expected_pairs(correlations)
    pairs = comovement.find_correlated_pairs(market).collect()
    assert [row.correlation for row in pairs] == pytest.approx(
        [expected[row[:2]] for row in pairs]
    )
    assert len({row[:2] for row in pairs}) == len(pairs) >= 0.9 * len(expected) > 0
    small_block_pairs_df = comovement.find_correlated_pairs(market, block_rows=2)
    assert sorted_values(small_block_pairs_df, "ticker_a", "ticker_b") == sorted(
        row[:2] for row in pairs
    )


def make_vector_df(spark, matrix):
    table = pa.table(
        {
            "id": np.arange(len(matrix)),
            "vector": matrices.to_vectors(matrices.normalize_rows(matrix)),
        }
    )
    return spark.createDataFrame(table).withColumn("group", lit(0))


def test_unrelated_vectors_do_not_affect_lsh_matches(spark):
    matrix = np.random.default_rng(1).standard_normal((2000, 100))
    matrix[100:200] = matrix[:100] + 0.6 * matrix[100:200]
    low_recall_params = LshParams(bits=8, tables=3)
    vector_dfs = (make_vector_df(spark, matrix[:size]) for size in (200, 2000))
    subset_matches, full_matches = (
        sorted_values(find_similar_pairs(df, 0.8, low_recall_params), "low")
        for df in vector_dfs
    )
    assert subset_matches == full_matches and 20 < len(subset_matches) < 80
    assert (
        comovement.PAIR_HASHING.miss_chance(0.8)
        < 0.02
        < low_recall_params.miss_chance(0.8)
    )


def test_pruning_distant_blocks_preserves_connected_components(spark, caplog):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.standard_normal((6, 50)), 40, axis=0) + rng.normal(
        0, 0.01, (240, 50)
    )
    with caplog.at_level("INFO", "closebell"):
        edges = np.array(
            values(
                find_spanning_edges(make_vector_df(spark, matrix), 0.7, block_rows=20)
            )
        )
    assert matrices.union_components(np.arange(240), *edges.T).tolist() == [
        n - n % 40 for n in range(240)
    ]
    skipped_tiles, total_tiles = caplog.records[0].args
    assert total_tiles == 78 and skipped_tiles > total_tiles / 2


def test_comovement_groups_are_independent_of_block_size(market, folder):
    groups_df = comovement.find_comovement_groups(market, block_rows=2)
    assert_same_rows(
        groups_df.toArrow(), connect_duckdb(folder).sql(learning.COMOVEMENT_GROUPS_SQL)
    )


def test_market_factor_matches_first_principal_component(market, correlations):
    eigenvalues, eigenvectors = np.linalg.eigh(correlations.to_numpy())
    loadings = (
        eigenvectors[:, -1]
        * np.sqrt(eigenvalues[-1])
        * np.sign(eigenvectors[:, -1].sum())
    )
    factor_rows = comovement.compute_market_factor(market).collect()
    assert {row.ticker: row.loading for row in factor_rows} == pytest.approx(
        dict(zip(correlations, loadings, strict=True))
    )
    assert factor_rows[0].explained_share == pytest.approx(np.mean(loadings**2))


def test_sector_inference_has_no_label_leakage(market):
    inferred_df = infer_sectors(market)
    assert accuracy(inferred_df) >= 0.8
    ticker, predicted = sorted_values(
        inferred_df.filter("sector = predicted_sector"), "ticker", "predicted_sector"
    )[0]
    mislabelled_sector = when(col("ticker") == ticker, "Mislabelled").otherwise(
        col("sector")
    )
    relabelled_market = replace(
        market, stocks=market.stocks.withColumn("sector", mislabelled_sector)
    )
    reinferred_df = infer_sectors(
        relabelled_market, stocks_per_task=20, sectors_per_task=4
    )
    assert values(
        reinferred_df.filter(col("ticker") == ticker), "predicted_sector"
    ) == [predicted]


def test_models_handle_constant_prices_and_stocks_without_peers(spark):
    rows = [
        *make_price_series([10, 10, 10, 10], 1),
        *make_price_series([1, 2], 2),
        *make_price_series([5, 6, 0, 4, 7], 3),
    ]
    series = build_return_series(bars(spark, rows), stocks(spark), TODAY, min_returns=3)
    assert sorted_values(infer_sectors(series)) == [
        ("AAA", "Metals", None),
        ("CCC", None, "Metals"),
    ]
    assert values(comovement.find_comovement_groups(series)) == [("CCC", "CCC", 1)]
    assert values(comovement.compute_market_factor(series)) == [
        pytest.approx(("CCC", 1, 1))
    ]
    assert comovement.find_correlated_pairs(series).collect() == []


def test_risk_clusters_have_low_inertia_and_assign_nearest_centroid(spark, folder):
    clusters = learning.stock_risk_clusters(spark, folder).toArrow()
    expected_features = connect_duckdb(folder).sql(f"""
        WITH {BARS_CTE}, moves AS (
            SELECT ticker, trade_date, close / lag(close) OVER w - 1 AS r, close / max(close) OVER w - 1 AS fall,
                   close / lag(close, 126) OVER w - 1 AS gain
            FROM bars WHERE close > 0 AND {LAST_400_DAYS} WINDOW w AS ({TICKER_WINDOW})
        )
        SELECT ticker, stddev_samp(r) * sqrt(252) AS volatility, min(fall) AS drawdown,
               arg_max(gain, trade_date) AS return_6m
        FROM moves GROUP BY ticker HAVING count(*) >= 127
    """)
    assert_same_rows(clusters, expected_features)
    points, labels = (
        np.column_stack([clusters[name] for name in FEATURES]),
        clusters["cluster_id"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.column_stack(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(points)), labels].sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("last_closes", [[10, 10], [10, 12]])
def test_clustering_handles_fewer_distinct_stocks_than_clusters(spark, last_closes):
    rows = [
        row
        for n, close in enumerate(last_closes, 1)
        for row in make_price_series([10] * 126 + [close], n)
    ]
    assert len(
        set(values(cluster_by_risk(bars(spark, rows), stocks(spark)), "cluster_id"))
    ) == len(set(last_closes))


def test_clustering_warns_on_low_explained_variance(spark, data_dir, caplog):
    tables = Tables(spark, data_dir)
    cluster_by_risk(tables.bars(), tables.stocks(), clusters=2)
    assert any(
        record.levelname == "WARNING" and "2 risk profiles" in record.message
        for record in caplog.records
    )


def test_volume_forecast_outperforms_both_baselines(tables, folder):
    forecast_df, rmse = forecasts.forecast_volume(
        tables.bars(), tables.stocks(), date(2026, 4, 1)
    )
    expected = connect_duckdb(folder).sql(f"""
        WITH {BARS_CTE}
        SELECT ticker, trade_date, ln(volume) AS log_volume, lag(ln(volume)) OVER w AS previous,
               avg(ln(volume)) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mean_30
        FROM bars WHERE volume > 0 WINDOW w AS ({TICKER_WINDOW})
        QUALIFY row_number() OVER w > 30 AND trade_date >= DATE '2026-04-01'
    """)
    assert_same_rows(
        forecast_df.toArrow(), expected.select("ticker, trade_date, log_volume")
    )
    for baseline in ("previous", "mean_30"):
        [(baseline_rmse,)] = expected.aggregate(
            f"sqrt(avg(({baseline} - log_volume) ** 2))"
        ).fetchall()
        assert rmse[baseline] == pytest.approx(baseline_rmse)
        assert rmse["predicted"] <= 0.95 * baseline_rmse


def test_volume_forecast_has_no_lookahead_bias(spark):
    volumes = [1000 + n * 37 % 400 for n in range(60)] + [0, None, 900, 800, 700]

    def predict(input_volumes):
        forecast = forecasts.forecast_volume(
            bars(spark, make_volume_series(input_volumes)), stocks(spark), ago(6)
        )
        return values(forecast.rows.orderBy("trade_date"), "predicted")

    original = predict(volumes)
    perturbed = predict([*volumes[:-2], 10**9, 700])
    assert (
        len(original) == 5
        and original[:-1] == perturbed[:-1]
        and original[-1] != perturbed[-1]
    )


def test_volatility_forecast_outperforms_trailing_volatility(tables, folder):
    forecast_df, errors = forecasts.forecast_volatility(
        tables.bars(), tables.stocks(), date(2026, 1, 1)
    )
    expected = connect_duckdb(folder).sql(f"""
        WITH {BARS_CTE}, {RETURNS_CTE}
        SELECT ticker, trade_date, stddev_samp(r) OVER (w ROWS 20 PRECEDING) * sqrt(252) * 100 AS trailing_pct,
               stddev_samp(r) OVER (w ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING) * sqrt(252) * 100 AS realized_pct
        FROM returns WINDOW w AS ({TICKER_WINDOW})
        QUALIFY row_number() OVER w > 62 AND lead(r, 21) OVER w IS NOT NULL AND trade_date >= DATE '2026-01-01'
    """)
    assert_same_rows(forecast_df.toArrow(), expected)
    assert errors["predicted_pct"] <= 0.9 * errors["trailing_pct"]


def test_volatility_forecast_is_finite_without_training_data(spark):
    rows = [
        *make_price_series([10, 11] * 45, 1),
        *make_price_series([7] * 90, 2),
        *make_price_series([0.0001, 9999] + [5, 6] * 44, 3),
    ]
    predicted = values(
        forecasts.forecast_volatility(bars(spark, rows), stocks(spark), ago(999)).rows,
        "predicted_pct",
    )
    assert len(predicted) == 18 and all(0 <= value < 1000 for value in predicted)


def test_injected_anomalies_get_highest_suspect_scores(spark):
    rng = np.random.default_rng(6)
    rows = {}
    for stock_id in range(10):
        closes = (100 * np.exp(np.cumsum(rng.normal(0, 0.01, 200)))).round(2)
        for n, (prev_close, close) in enumerate(zip(closes, closes[1:], strict=False)):
            price_range = {
                "high": round(max(prev_close, close) + 0.3, 2),
                "low": round(min(prev_close, close) - 0.3, 2),
            }
            volume = int(rng.lognormal(10, 0.4))
            rows[stock_id, n] = make_bar(
                ago(200 - n),
                close,
                stock_id,
                open=prev_close,
                volume=volume,
                **price_range,
            )
    # Inject synthetic anomalies, each mild enough to pass the four validation rules.
    close = rows[4, 50]["close"]
    rows[1, 50]["open"] = 0
    rows[2, 50]["vwap"] = 999
    rows[3, 50]["volume"] *= 1000
    rows[4, 50] |= {"close": round(close * 1.3, 2), "high": round(close * 1.3, 2)}
    rows[5, 50] |= dict.fromkeys(("open", "high", "low", "vwap", "volume"))
    rows[6, 50]["close"] = -1
    scored_df = score_bars(
        bars(spark, rows.values()),
        stocks(spark, [make_stock(n, f"T{n}") for n in range(10)]),
    )
    assert scored_df.count() == len(rows) - 1
    suspects = sorted_values(
        scored_df.filter("is_suspect"), "ticker", "trade_date", "reason"
    )
    assert suspects[:4] == [
        ("T1", ago(150), "open_outside_range"),
        ("T2", ago(150), "vwap_outside_range"),
        ("T3", ago(150), "unusual_volume"),
        ("T4", ago(150), "jump_undone_next_day"),
    ]
    assert suspects[4:] == [("T4", ago(149), "opening_gap")]


@pytest.mark.parametrize("place", [150, 299])
def test_tenfold_close_is_scored_and_flagged(spark, place):
    # Inject one outlier into an otherwise low-volatility series.
    closes = [(100 + n % 3) * (10 if n == place else 1) for n in range(300)]
    suspect_flags = values(
        score_bars(bars(spark, make_price_series(closes)), stocks(spark)).orderBy(
            "trade_date"
        ),
        "is_suspect",
    )
    assert (
        len(suspect_flags) == 300
        and suspect_flags[place]
        and not any(suspect_flags[:place])
    )

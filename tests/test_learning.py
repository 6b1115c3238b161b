"""Test the fitted models against brute-force results, optimality conditions and held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import make_snapshot
from tests.support import collect_sorted_rows, get_reference_rows
from yieldmill.learning import comovement, cut_risk, queries, sector_labels
from yieldmill.learning.comovement import find_correlated_members
from yieldmill.learning.portfolio import compute_min_variance_weights
from yieldmill.learning.regressions import FAIR_PE_FEATURES
from yieldmill.learning.styles import (
    STYLE_FEATURES,
    cluster_by_style,
    build_style_features,
)
from yieldmill.models import histories
from yieldmill.settings import ACCEPTED_SECTORS
from yieldmill.sources.company_list import sector_members
from yieldmill.sources.tables import read_table, read_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_reference_df(name: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(get_reference_rows(name, data_dir))


def reference_style_ranks(data_dir: str) -> pd.DataFrame:
    features = (
        get_reference_df("newest_snapshots", data_dir)
        .set_index("ticker")[list(STYLE_FEATURES)]
        .dropna()
    )
    return (features.rank(method="min") - 1) / len(features)


def reference_correlations(data_dir: str) -> dict[tuple[str, str], pd.Series]:
    """Return each sector member's correlations with its eligible peers, in descending order."""
    returns = get_reference_df("monthly_returns", data_dir).merge(
        get_reference_df("listed_sectors", data_dir)
    )
    correlations = {}
    for sector, sector_returns in returns.groupby("sector"):
        return_matrix = sector_returns.pivot(
            index="month_start", columns="ticker", values="monthly_return"
        )
        for ticker, peers in return_matrix.corr(min_periods=36).items():
            correlations[sector, ticker] = (
                peers.drop(ticker).dropna().sort_values(ascending=False)
            )
    return correlations


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (
        np.sign(scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()).mean()
        / 2
        + 0.5
    )


def test_fair_pe_matches_regression_with_sector_dummies(spark, data_dir):
    examples = (
        get_reference_df("listed_sectors", data_dir)
        .merge(get_reference_df("newest_snapshots", data_dir).drop(columns="sector"))
        .merge(get_reference_df("int_dividend_cagr", data_dir))
        .query("trailing_pe > 0 and 0 <= payout_ratio <= 2")
        .dropna(subset="dividend_cagr_5y")
        .sort_values(["sector", "ticker"])
    )
    design_matrix = np.hstack(
        [pd.get_dummies(examples.sector), examples[list(FAIR_PE_FEATURES)]]
    )
    fair_pe = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(examples.trailing_pe))[0]
    )
    expected = zip(examples.sector, examples.ticker, map(pytest.approx, fair_pe))
    actual = collect_sorted_rows(
        queries.fair_pe_model(spark, data_dir), "sector", "ticker", "fair_pe"
    )
    assert actual == list(expected)


def test_style_peers_are_exact_nearest_neighbours(spark, data_dir):
    ranks = reference_style_ranks(data_dir)
    peer_distances = defaultdict(list)
    for ticker, _, peer, distance in collect_sorted_rows(
        queries.similar_companies(spark, data_dir)
    ):
        assert distance == pytest.approx(
            np.linalg.norm(ranks.loc[ticker] - ranks.loc[peer])
        )
        peer_distances[ticker].append(distance)
    for ticker, point in ranks.iterrows():
        distances = np.linalg.norm(ranks.drop(ticker) - point, axis=1)
        assert peer_distances[ticker] == pytest.approx(sorted(distances)[:5])


def test_style_clustering_converges_with_low_inertia_and_saves_centroids(
    spark, large_dir, tmp_path
):
    features_df = build_style_features(read_table(spark, large_dir, "raw_fundamentals"))
    assignments = (
        cluster_by_style(features_df, str(tmp_path)).toPandas().set_index("ticker")
    )
    ranks = reference_style_ranks(large_dir)
    assert sorted(assignments.index) == sorted(ranks.index)
    ranks = ranks.loc[assignments.index]
    centroids = ranks.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(ranks.to_numpy()[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == list(range(6))
    assert assignments.distance.tolist() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.cluster_no]
    )
    assert assignments.cluster_size.equals(
        assignments.groupby("cluster_no").distance.transform("size")
    )
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.98
    saved_centroids = (
        pd.read_parquet(tmp_path / "cluster_means.parquet")
        .set_index("cluster_no")
        .sort_index()
    )
    assert saved_centroids.to_numpy() == pytest.approx(centroids.to_numpy())

    baseline_inertias = []
    for seed in range(10):
        baseline_centroids = ranks.sample(6, random_state=seed).to_numpy()
        for _ in range(50):
            squared_distances = (
                (ranks.to_numpy()[:, None] - baseline_centroids) ** 2
            ).sum(axis=2)
            baseline_centroids = (
                ranks.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
            )
        baseline_inertias.append(squared_distances.min(axis=1).sum())
    assert (assignments.distance**2).sum() <= 1.03 * min(baseline_inertias)


def make_sector_data(spark, returns: np.ndarray):
    """Build one sector's members and monthly returns from a matrix with one row per company."""
    tickers = [f"T{i:04d}" for i in range(len(returns))]
    months = pd.date_range("2020-01-01", periods=returns.shape[1], freq="MS").date
    stacked_returns = pd.DataFrame(returns, tickers, months).stack().reset_index()
    returns_df = spark.createDataFrame(
        stacked_returns, "ticker string, month_start date, monthly_return double"
    )
    return (
        returns_df.select("ticker", F.lit("Energy").alias("sector")).distinct(),
        returns_df,
    )


def test_correlation_ties_are_broken_by_ticker(spark):
    identical_returns = np.tile(np.random.default_rng(0).normal(0, 0.05, 40), (12, 1))
    actual = collect_sorted_rows(
        find_correlated_members(*make_sector_data(spark, identical_returns)),
        "ticker",
        "place",
        "peer_ticker",
    )
    assert [peer for *_, peer in actual[:3] + actual[-3:]] == [
        f"T000{n}" for n in (1, 2, 3, 0, 1, 2)
    ]


def test_members_whose_months_overlap_only_with_each_other_are_paired(spark):
    returns = np.random.default_rng(0).normal(0, 0.05, (300, 80))
    returns[2:, :36] = returns[:2, 36:] = np.nan
    peers_df = find_correlated_members(
        *make_sector_data(spark, returns), block_members=4
    )
    pairs = collect_sorted_rows(
        peers_df.where("ticker < 'T0002'"), "ticker", "peer_ticker"
    )
    assert pairs == [("T0000", "T0001"), ("T0001", "T0000")]


def test_comparison_count_scales_linearly_with_sector_size(spark, monkeypatch):
    original_compare = comovement._compare
    comparison_counts = Counter()

    def compare_spy(blocks_df, series_df):
        block_sizes_df = blocks_df.distinct().groupBy("block").count()
        comparison_counts[sector_size] += sum(
            row["count"] ** 2 for row in block_sizes_df.collect()
        )
        return original_compare(blocks_df, series_df)

    monkeypatch.setattr(comovement, "_compare", compare_spy)
    for sector_size in (500, 2000):
        returns = np.random.default_rng(sector_size).normal(0, 0.05, (sector_size, 60))
        peers_df = find_correlated_members(
            *make_sector_data(spark, returns), block_members=32
        )
        exact_top3_mean = np.sort(np.corrcoef(returns))[:, -4:-1].mean()
        assert peers_df.agg(F.avg("correlation")).first()[0] > exact_top3_mean - 0.05
    assert comparison_counts[2000] < 4.6 * comparison_counts[500]


@pytest.mark.parametrize(
    "folder, block_members, tolerance",
    [("sample_dir", 256, 0.0), ("awkward_dir", 256, 0.0), ("large_dir", 16, 0.01)],
)
def test_correlated_peers_match_brute_force_within_tolerance(
    spark, request, folder, block_members, tolerance
):
    data_dir = request.getfixturevalue(folder)
    companies_df, raw_prices_df = read_tables(
        spark, data_dir, "companies", "raw_prices"
    )
    members_df = sector_members(companies_df)
    returns_df = histories.monthly_returns(raw_prices_df)
    actual = collect_sorted_rows(
        find_correlated_members(members_df, returns_df, block_members)
    )
    expected = reference_correlations(data_dir)
    expected_ranks = [
        (*member, i + 1)
        for member in expected
        for i in range(len(expected[member][:3]))
    ]
    assert [row[:3] for row in actual] == sorted(expected_ranks)
    for sector, ticker, _, peer, correlation in actual:
        assert correlation == pytest.approx(expected[sector, ticker][peer])
    exact_top3_mean = np.concatenate([peers[:3] for peers in expected.values()]).mean()
    assert np.mean([row[-1] for row in actual]) >= exact_top3_mean - tolerance - 1e-9


def test_cut_model_beats_payout_ratio_baseline_without_lookahead_bias(
    spark, large_dir, tmp_path
):
    dividends_df, snapshots_df = read_tables(
        spark, large_dir, "raw_dividends", "fundamentals_history"
    )
    predictions = cut_risk.backtest(
        dividends_df, snapshots_df, 2024, str(tmp_path / "all")
    ).toPandas()
    predictions = predictions.set_index("ticker").sort_index()
    scoring_year_snapshots = snapshots_df.where(
        F.year("extracted_at") == 2024
    ).toPandas()
    latest_snapshots = scoring_year_snapshots.sort_values(
        "extracted_at"
    ).drop_duplicates("ticker", keep="last")
    payout_ratios = (
        latest_snapshots.set_index("ticker")
        .payout_ratio.reindex(predictions.index)
        .fillna(-1e9)
    )
    auc = roc_auc(predictions.cut_probability, predictions.was_cut)
    assert auc > roc_auc(payout_ratios, predictions.was_cut)
    metrics = pd.read_parquet(tmp_path / "all" / "cut_model_quality.parquet").iloc[0]
    assert (metrics.examples, metrics.roc_auc) == (
        len(predictions),
        pytest.approx(auc, abs=1e-3),
    )

    as_of_inputs = dividends_df.where(F.year("date") <= 2024), snapshots_df.where(
        F.year("extracted_at") <= 2024
    )
    as_of_predictions = (
        cut_risk.backtest(*as_of_inputs, 2024, str(tmp_path / "past"))
        .toPandas()
        .sort_values("ticker")
    )
    expected = predictions.cut_probability.tolist()
    assert as_of_predictions.cut_probability.tolist() == pytest.approx(
        expected, abs=1e-9
    )


def test_cut_model_labels_and_scores_every_company_in_scoring_year(spark, data_dir):
    totals = (
        get_reference_df("yearly_totals", data_dir)
        .set_index(["ticker", "year"])
        .total.to_dict()
    )
    history_df = read_table(spark, data_dir, "fundamentals_history")
    snapshot_tickers = {
        row.ticker for row in history_df.where("year(extracted_at) = 2024").collect()
    }
    expected = [
        (ticker, totals.get((ticker, 2025), 0) < totals[ticker, 2024])
        for ticker in sorted(snapshot_tickers)
        if (ticker, 2024) in totals
    ]
    predictions = collect_sorted_rows(queries.dividend_cut_model(spark, data_dir))
    assert [row[:2] for row in predictions] == expected
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_sector_model_accuracy_matches_in_sample_majority_baseline(
    spark, large_dir, tmp_path
):
    tables = read_tables(spark, large_dir, "companies", "raw_fundamentals")
    predictions = (
        sector_labels.predict_sectors(*tables, str(tmp_path)).dropna().collect()
    )
    vendor_sectors = {
        row["ticker"]: row["sector"]
        for row in get_reference_rows("newest_snapshots", large_dir)
    }
    label_counts = defaultdict(Counter)
    for row in predictions:
        label_counts[vendor_sectors[row.ticker]][row.listed_sector] += 1
    baseline_accuracy = sum(
        max(counts.values()) for counts in label_counts.values()
    ) / len(predictions)
    accuracy = np.mean(
        [row.predicted_sector == row.listed_sector for row in predictions]
    )
    assert accuracy >= baseline_accuracy - 0.01
    metrics = pd.read_parquet(tmp_path / "sector_model_quality.parquet")
    assert metrics.held_out_accuracy[0] == pytest.approx(accuracy)

    unseen_company_df = spark.createDataFrame(
        [("NEW", "Fuels", "Unheard of")], ["ticker", "sector", "industry"]
    )
    saved_model_df = spark.read.parquet(f"{tmp_path}/sector_model.parquet")
    assert (
        sector_labels.predict(unseen_company_df, saved_model_df)
        .first()
        .predicted_sector
        == "Energy"
    )


def test_company_label_does_not_leak_into_its_own_prediction(table, tmp_path):
    snapshots_df = table(
        "raw_fundamentals",
        make_snapshot("A"),
        make_snapshot("B"),
        make_snapshot("C", sector=None),
    )
    predictions = set()
    for i, listed_sectors in enumerate(
        [["Energy"], ["Utilities"], ["Energy", "Utilities"]]
    ):
        listings = [
            ("B", None, "Materials"),
            *[("A", None, name) for name in listed_sectors],
        ]
        companies_df = table("companies", *listings)
        rows = collect_sorted_rows(
            sector_labels.predict_sectors(companies_df, snapshots_df, f"{tmp_path}/{i}")
        )
        assert rows[0][1] == (listed_sectors[0] if len(listed_sectors) == 1 else None)
        assert all(
            sector in ACCEPTED_SECTORS and 0 < probability < 1
            for *_, sector, probability in rows
        )
        predictions.add(rows[0][2:])
    assert [sector for sector, _ in predictions] == ["Materials"]


@pytest.mark.parametrize("target, limit", [(4.5, 0.3), (0.0, 1.0), (6.0, 0.25)])
def test_portfolio_weights_satisfy_kkt_conditions(spark, target, limit):
    rng = np.random.default_rng(11)
    sectors = list("WXYZ")
    assets = pd.DataFrame(
        {
            "sector": rng.choice(sectors, 80, p=[0.6, 0.2, 0.1, 0.1]),
            "current_yield_pct": rng.uniform(1, 7.5, 80),
            "beta": rng.uniform(0.3, 1.6, 80),
            "own_variance": rng.uniform(0.001, 0.01, 80),
        }
    )
    sector_returns = rng.normal(0, 0.03, (60, 4)) + rng.normal(0, 0.03, (60, 1))
    covariance = pd.DataFrame(sector_returns, columns=sectors).cov()
    holdings = compute_min_variance_weights(
        spark.createDataFrame(assets), covariance, target, limit
    ).toPandas()
    weights = holdings.weight.to_numpy()
    sector_dummies = pd.get_dummies(holdings.sector)[sectors].to_numpy(float)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)

    # Inequalities are weights @ constraints >= bounds. Only binding ones may have nonzero multipliers.
    constraints = np.column_stack([holdings.current_yield_pct, -sector_dummies])
    slack = weights @ constraints - np.r_[target, [-limit] * 4]
    assert slack.min() >= -1e-7
    exposures = sector_dummies * holdings.beta.to_numpy()[:, None]
    gradient = (
        np.diag(holdings.own_variance) + exposures @ covariance.to_numpy() @ exposures.T
    ) @ weights
    binding_constraints = np.column_stack([np.ones(80), constraints[:, slack < 1e-7]])
    multipliers = np.linalg.lstsq(
        binding_constraints[weights > 0], gradient[weights > 0]
    )[0]
    reduced_costs = gradient - binding_constraints @ multipliers
    assert (
        np.abs(reduced_costs[weights > 0]).max() < 1e-8 and reduced_costs.min() > -1e-8
    )
    if np.linalg.matrix_rank(binding_constraints) == binding_constraints.shape[1]:
        assert multipliers[1:].min(initial=0) >= -1e-8


def test_portfolio_holds_buy_signal_tickers_and_satisfies_constraints(
    spark, sample_dir
):
    holdings = queries.income_portfolio_weights(spark, sample_dir, 3.5, 0.2).toPandas()
    assert sorted(holdings.ticker) == sorted(
        set(get_reference_df("mart_buy_signals", sample_dir).ticker)
    )
    assert holdings.weight.sum() == pytest.approx(1)
    assert holdings.weight @ holdings.current_yield_pct >= 3.5 - 1e-6
    assert holdings.groupby("sector").weight.sum().max() <= 0.2 + 1e-6


@pytest.mark.parametrize(
    "yields, target, limit, status, weights",
    [
        ([4.01, 1.01], 4.0, 1.0, "optimal", [299 / 300, 1 / 300]),
        ([4.0, 1.0], 4.0, 1.0, "optimal", [1, 0]),
        ([50.0, 10.0], 40.0, 1.0, "optimal", [0.75, 0.25]),
        ([1e9, 1.0], 4.0, 0.5, "optimal", [0.5, 0.5]),
        ([6.0, 1.0], 4.0, 0.6, "optimal", [0.6, 0.4]),
        ([6.0, 1.0], 4.01, 0.6, "yield_out_of_reach", [None, None]),
        ([6.0, 5.0], 4.0, 0.25, "too_few_sectors", [None, None]),
    ],
)
def test_portfolio_meets_target_yield_or_reports_infeasibility(
    spark, yields, target, limit, status, weights
):
    rows = [(sector, yield_pct, 1.0, 0.01) for sector, yield_pct in zip("XY", yields)]
    assets_df = spark.createDataFrame(
        rows, ["sector", "current_yield_pct", "beta", "own_variance"]
    )
    holdings = sorted(
        compute_min_variance_weights(assets_df, pd.DataFrame(), target, limit).collect()
    )
    assert {row.status for row in holdings} == {status}
    assert [row.weight for row in holdings] == pytest.approx(weights, abs=1e-7)

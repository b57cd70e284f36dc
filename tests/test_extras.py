"""Jobs without a reference SQL: chi-square tests, the forecast, the model and the paged source."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.operators.chisquare import chi2_upper_tail
from ticketlake.plans import demand, forecast, model, pages
from ticketlake.schema import BOROUGH_POPULATIONS
from ticketlake.sources.tables import read_agencies, read_pages, read_store


def test_chi2_upper_tail_known_values():
    # Reference values of the chi-square survival function.
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(9.487729036781154, 4) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0
    assert chi2_upper_tail(2.0, 2) == pytest.approx(math.exp(-1.0), rel=1e-12)
    assert chi2_upper_tail(5.0, 0) is None


def _demand_cells(spark, root):
    rows = demand.demand_rows(read_store(spark, root)).groupBy("month", "borough").count().collect()
    return {(r["month"], r["borough"]): r["count"] for r in rows}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_chi_square_tests_match_brute_force(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    cells = _demand_cells(spark, root)
    months = sorted({m for m, _ in cells})
    per_month = np.array([sum(v for (m, _), v in cells.items() if m == mm) for mm in months], dtype=float)
    e = per_month.sum() / len(months)
    got = demand.month_effect_chi_square(read_store(spark, root)).first()
    assert got["months"] == len(months) and got["dof"] == len(months) - 1
    assert got["chi_square"] == pytest.approx(((per_month - e) ** 2 / e).sum(), rel=1e-9)
    z = (per_month - e) / math.sqrt(e)
    assert got["top_month"] == months[int(np.argmax(z))]
    assert got["p_value"] == pytest.approx(chi2_upper_tail(got["chi_square"], got["dof"]), rel=1e-9)

    names = sorted(BOROUGH_POPULATIONS)
    obs = np.array([sum(v for (_, b), v in cells.items() if b == n) for n in names], dtype=float)
    pop = np.array([BOROUGH_POPULATIONS[n] for n in names], dtype=float)
    exp = obs.sum() * pop / pop.sum()
    got = demand.borough_effect_chi_square(read_store(spark, root), demand.populations(spark)).first()
    assert got["chi_square"] == pytest.approx(((obs - exp) ** 2 / exp).sum(), rel=1e-9)
    assert got["top_borough"] == names[int(np.argmax((obs - exp) / np.sqrt(exp)))] and got["dof"] == 4

    table = np.array([[cells.get((m, b), 0) for b in names] for m in months], dtype=float)
    table = table[:, table.sum(axis=0) > 0]
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
    got = demand.month_borough_independence(read_store(spark, root), demand.populations(spark)).first()
    assert got["months"] == table.shape[0] and got["boroughs"] == table.shape[1]
    assert got["chi_square"] == pytest.approx(((table - expected) ** 2 / expected).sum(), rel=1e-9)
    assert got["dof"] == (table.shape[0] - 1) * (table.shape[1] - 1)


def test_forecast_matches_least_squares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = {r["borough"]: r for r in forecast.monthly_volume_forecast(read_store(spark, root)).collect()}
    cells = _demand_cells(spark, root)
    target = out["BRONX"]["forecast_month"]
    assert target == "2025-07"
    ty, tm = int(target[:4]), int(target[5:])
    t = ty * 12 + tm - 1
    for borough, row in out.items():
        xs = np.arange(t - row["history_months"], t, dtype=float)
        ys = np.array([cells.get((f"{int(x) // 12:04d}-{int(x) % 12 + 1:02d}", borough), 0) for x in xs], dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1)
        assert row["trend_per_month"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert row["forecast_requests"] == pytest.approx(max(0.0, intercept + slope * t), rel=1e-6)


def test_model_beats_mean_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = model.training_rows(read_store(spark, root), read_agencies(spark, root))
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    fitted = model.fit_days_to_close(train)
    scored = model.predict_days(fitted, test)
    mean = train.agg(F.avg("label")).first()[0]
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("mean"),
    ).first()
    assert err["model"] < err["mean"]
    out = model.days_to_close_model(read_store(spark, root), read_agencies(spark, root))
    assert out.where(F.col("expected_days_to_close") < 0).count() == 0


def test_paged_source_round_trips_landed_pages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    source = read_pages(spark, root).where(F.col("http_status") == 200).orderBy("page_id")
    fetched = pages.remote_paged_fetch_job(spark, root).orderBy("page_id")
    assert [r["body"] for r in fetched.collect()] == [r["body"] for r in source.collect()]

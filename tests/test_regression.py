import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pytest

from panelcast.functions.numeric import normal_quantile
from panelcast.plans import regression_queries as rq
from tests.oracle import assert_matches_sql

CASES = [
    (rq.regression_features, rq.REGRESSION_FEATURES_SQL),
    (rq.linear_regression, rq.LINEAR_REGRESSION_SQL),
    (rq.log10_regression, rq.LOG10_REGRESSION_SQL),
    (rq.ln_regression, rq.LN_REGRESSION_SQL),
    (rq.standardize_features, rq.STANDARDIZE_FEATURES_SQL),
    (rq.residual_qq, rq.RESIDUAL_QQ_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_regression_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, rel=1e-7, abs_tol=1e-7) > 0


TEN = [10, 12, 11, 14, 13, 16, 18, 17, 20, 22]


def cells_of(spark, series: dict):
    rows = [
        (ticker, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(p), 1)
        for ticker, prices in series.items()
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, "ticker string, date date, price double, n_rows bigint")


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.01, 0.2, 0.425, 0.5, 0.6, 0.9, 0.975, 0.999999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "u double").select("u", normal_quantile("u").alias("z"))
    for r in df.collect():
        assert r["z"] == pytest.approx(NormalDist().inv_cdf(r["u"]), rel=1e-12, abs=1e-12)

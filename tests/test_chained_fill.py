"""Tests for chained regression imputation of numeric columns."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tableprep.jobs import learning
from tableprep.models import kernels
from tableprep.models.chained_fill import ChainedFill
from tableprep.models.kernels import condense, to_lists, to_matrix
from tableprep.operators.impute import impute_numeric
from tableprep.operators.select import select_numeric
from tableprep.sources.tables import read_table
from tests.support.compare import assert_same_rows


def test_outperforms_mode_imputation_on_masked_values(spark, data_dir):
    films = read_table(spark, data_dir("sf0.01"), "films").withColumn(
        "truth", col("gross")
    )
    masked_df = films.withColumn("gross", expr("if(film_id % 5 = 0, NULL, gross)"))
    model = ChainedFill.fit(masked_df, exclude=["film_id", "truth"])

    def mean_abs_log_error(df):
        return (
            df.filter("film_id % 5 = 0")
            .selectExpr("avg(abs(ln(gross / truth)))")
            .first()[0]
        )

    assert model.settled
    assert mean_abs_log_error(model.apply(masked_df)) < 0.5 * mean_abs_log_error(
        impute_numeric(masked_df)
    )


def test_coefficients_match_least_squares_on_full_data(frame):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(600, 1)) + rng.normal(size=(600, 3)) / 2
    missing = rng.random(data.shape) < 0.25
    df = frame(
        "a double, b double, c double", *map(tuple, np.where(missing, np.nan, data))
    )
    model = ChainedFill.fit(df.repartition(3), tolerance=0, max_iterations=3)
    assert not model.settled

    modes, means, stddevs = np.array([(a.mode, a.mean, a.stddev) for a in model.axes]).T
    rows = np.column_stack(
        [(np.where(missing, modes, data) - means) / stddevs, np.ones(600)]
    )
    for coefficients in model.history:
        for j in range(3):
            observed = rows[~missing[:, j]]
            weights = np.linalg.lstsq(np.delete(observed, j, axis=1), observed[:, j])[0]
            assert np.delete(coefficients[j], j) == pytest.approx(weights, abs=0.005)
        for j in range(3):
            rows[missing[:, j], j] = rows[missing[:, j]] @ coefficients[j]


def test_condense_preserves_gram_matrix_per_missingness_pattern():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(900, 4))
    missing = rng.random((900, 3)) < 0.3
    batches = (
        pa.record_batch({"values": to_lists(chunk), "gaps": to_lists(mask)})
        for chunk, mask in zip(np.split(values, 9), np.split(missing, 9), strict=True)
    )
    with mock.patch.object(kernels, "_BUFFER_ROWS", 200):
        (condensed,) = condense(batches, 3)
    condensed_values = to_matrix(condensed["values"], 4)
    condensed_missing = to_matrix(condensed["gaps"], 3)
    assert len(condensed_values) <= 8 * 4
    for pattern in np.unique(missing, axis=0):
        before = values[(missing == pattern).all(axis=1)]
        after = condensed_values[(condensed_missing == pattern).all(axis=1)]
        assert after.T @ after == pytest.approx(before.T @ before)


@pytest.mark.parametrize("tables", ["hostile", "empty", "null"])
def test_imputes_only_missing_numeric_values(spark, data_dir, tables):
    films = read_table(spark, data_dir(tables), "films").orderBy("film_id")
    imputed_df = learning.chained_imputation(spark, data_dir(tables)).orderBy("film_id")
    assert imputed_df.dtypes == films.dtypes
    imputable_cols = select_numeric(films).columns if tables == "hostile" else []
    before = films.toArrow().to_pydict()
    after = imputed_df.toArrow().to_pydict()
    for name in films.columns:
        for old, new in zip(before[name], after[name], strict=True):
            if name in imputable_cols and (old is None or math.isnan(old)):
                assert math.isfinite(new)
            else:
                assert new == old


def test_imputes_mean_without_predictors_and_preserves_constant_column(frame):
    df = frame("x double, c int", (-1.0, 4), (3.0, None), (None, 4))
    assert_same_rows(
        ChainedFill.fit(df).apply(df).collect(), [(-1.0, 4), (1.0, 4), (3.0, 4)]
    )

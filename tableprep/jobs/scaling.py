"""Numeric feature scaling jobs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tableprep.functions.scaling import Scaler
from tableprep.jobs.schemas import SCREENING_METRIC_COLUMNS
from tableprep.operators import grouped, outliers, scale
from tableprep.operators.select import conform_to_schema, select_numeric
from tableprep.plans import guided
from tableprep.sources.tables import read_table


def to_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert gross and score to feature vectors, returned as arrays for client compatibility."""
    films = read_table(spark, data_dir, "films").select("film_id", "gross", "score")
    array_columns = {
        name: F.when(F.isnotnull(name), vector_to_array(F.col(name)))
        for name in ("gross_vector", "score_vector")
    }
    return scale.to_vector(films, ["gross", "score"]).withColumns(array_columns)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale screening metrics to [0, 1] or a custom per-column range."""
    scalers = {
        "tickets_sold": Scaler("minmax"),
        "ticket_price": Scaler("minmax"),
        "snack_revenue": Scaler("minmax", -1, 1),
        "booking_fee": Scaler("minmax", 2, 6),
    }
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", *scalers
    )
    return scale.scale_columns(screenings, scalers)


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize viewer age, income, spend and card fee to z-scores."""
    columns = ["age", "income", "spend", "card_fee"]
    viewers = read_table(spark, data_dir, "viewers").select("viewer_id", *columns)
    return scale.scale_columns(viewers, columns, "zscore")


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric film columns, using min-max if bounded and z-score if long-tailed."""
    films = select_numeric(read_table(spark, data_dir, "films"))
    bounded_columns = {"duration", "facenumber_in_poster", "score", "title_year"}
    numeric_columns = films.drop("film_id").columns
    methods = {
        name: "minmax" if name in bounded_columns else "zscore"
        for name in numeric_columns
    }
    return scale.scale_columns(films, methods).drop(*numeric_columns)


def auto_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply guided scaling to the viewers table."""
    viewers = read_table(spark, data_dir, "viewers")
    numeric_columns = select_numeric(viewers).drop("viewer_id").columns
    derived_types = {scale.scaled_name(name): "double" for name in numeric_columns}
    return conform_to_schema(
        guided.auto_scale(viewers).table, viewers.schema, derived_types
    )


def scale_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale tickets sold and snack revenue per film so that hits and small films are comparable."""
    methods = {"tickets_sold": "zscore", "snack_revenue": "minmax"}
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", "film_id", *methods
    )
    return grouped.scale_by_group(screenings, "film_id", methods).drop(*methods)


def fit_zscore_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit means and standard deviations of screening metrics, excluding outliers such as typos."""
    screenings = read_table(spark, data_dir, "screenings")
    return outliers.fit_zscore_without_outliers(screenings, SCREENING_METRIC_COLUMNS)

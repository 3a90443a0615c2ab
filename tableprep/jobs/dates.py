"""Date parsing and feature extraction jobs."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tableprep.functions.dates import FRIDAY_SATURDAY
from tableprep.operators import dates
from tableprep.operators.select import conform_to_schema, select_text
from tableprep.plans import guided
from tableprep.sources.tables import read_table


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each film run's manually entered start, end and payment dates, or null if invalid."""
    columns = ["start_date", "end_date", "paid_date"]
    runs = read_table(spark, data_dir, "film_runs").select("run_id", *columns)
    return dates.parse_dates(runs, columns)


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's release year, keeping the manually entered year for comparison."""
    films = read_table(spark, data_dir, "films").select(
        "film_id", "title_date", "title_year"
    )
    return dates.extract_date_feature(films, "title_date", "year")


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each viewer's join date, which is stored as a string."""
    viewers = read_table(spark, data_dir, "viewers").select("viewer_id", "joined_on")
    return dates.extract_date_feature(viewers, "joined_on", "month")


def date_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the month from each run's payment date string, which is often invalid."""
    runs = read_table(spark, data_dir, "film_runs").select("run_id", "paid_date")
    return dates.extract_date_feature(runs, "paid_date", "day")


def date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each review's posting time."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "posted_at")
    return dates.extract_date_feature(reviews, "posted_at", "hour")


def date_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the minute from each screening's start time."""
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", "starts_at"
    )
    return dates.extract_date_feature(screenings, "starts_at", "minute")


def date_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the second from each film update's modification time."""
    updates = read_table(spark, data_dir, "film_updates").select(
        "update_id", "changed_at"
    )
    return dates.extract_date_feature(updates, "changed_at", "second")


def date_year_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each screening's booking date and start time."""
    columns = ["booked_on", "starts_at"]
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", *columns
    )
    return dates.extract_date_columns(screenings, columns, "year", "month", "day").drop(
        *columns
    )


def date_hour_minute_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, minute and second from each run's start timestamp string."""
    runs = read_table(spark, data_dir, "film_runs").select("run_id", "start_datetime")
    return dates.extract_date_columns(
        runs, "start_datetime", "hour", "minute", "second"
    )


def date_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from booking to settlement and from start to report for each screening."""
    column_pairs = [("booked_on", "settled_on"), ("starts_at", "reported_at")]
    screenings = read_table(spark, data_dir, "screenings")
    for start, end in column_pairs:
        screenings = dates.date_duration(screenings, start, end)
    return screenings.select(
        "screening_id", *(dates.duration_name(*pair) for pair in column_pairs)
    )


def date_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label screenings as weekday or weekend for Saturday-Sunday and Friday-Saturday weekends."""
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", "starts_at"
    )
    labelled = dates.date_day_type(screenings, "starts_at")
    return dates.date_day_type(
        labelled, "starts_at", FRIDAY_SATURDAY, "starts_at_weekday_fri_sat"
    )


def extract_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from one date and two timestamp columns of screenings in a single call."""
    columns = ["booked_on", "starts_at", "reported_at"]
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", *columns
    )
    return dates.extract_date_columns(screenings, columns, "hour")


def recover_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format film run dates, then derive the start hour and run duration."""
    columns = ["start_date", "start_datetime", "end_date", "agreed", "paid_date"]
    runs = read_table(spark, data_dir, "film_runs").select("run_id", *columns)
    parsed = dates.recover_dates(runs, columns, ["yyyy-M-d", "dd/MM/yyyy", "yyyyMMdd"])
    hour_column = "start_datetime_hour_extracted"
    duration_column = "start_date_end_date_duration"
    return (
        parsed.drop(*columns)
        .transform(
            dates.extract_date_feature, "start_datetime_parsed", "hour", hour_column
        )
        .transform(
            dates.date_duration, "start_date_parsed", "end_date_parsed", duration_column
        )
    )


def auto_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect film run string columns that contain dates and extract the year from each."""
    runs = read_table(spark, data_dir, "film_runs")
    derived_types = {
        dates.feature_name(name, "year"): "int" for name in select_text(runs).columns
    }
    return conform_to_schema(guided.auto_dates(runs).table, runs.schema, derived_types)


def auto_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's duration in days and flag whether the adviser would offer that step."""
    runs = read_table(spark, data_dir, "film_runs")
    date_columns = ("start_date", "end_date")
    prepared = guided.auto_duration(runs, date_columns)
    offered = any(
        row["duration_available"]
        for row in prepared.preparation.advice("duration").rows
    )
    return prepared.table.select(
        *runs.columns,
        F.lit(offered).alias("duration_offered"),
        dates.duration_name(*date_columns)
    )

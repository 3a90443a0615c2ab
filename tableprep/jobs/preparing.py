"""End-to-end preparation jobs: impute, extract date features, clean text, scale and write."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tableprep.jobs.loading import film_exports
from tableprep.jobs.schemas import (
    FILM_VERSION_ORDER,
    FILMS_SCHEMA,
    SCREENING_ID_COLUMNS,
)
from tableprep.models.column_advice import LearnedAdviser
from tableprep.operators.dates import date_duration
from tableprep.operators.impute import KEEP_ALL, fill_gaps
from tableprep.operators.lookup import count_keys, lookup_join, weight_lookup_by_usage
from tableprep.operators.modes import fit_modes
from tableprep.operators.nested import prepare_nested
from tableprep.operators.recommend import NONE
from tableprep.operators.scale import fit_scale, scaled_name
from tableprep.operators.select import conform_to_schema, select_numeric
from tableprep.operators.text import strip_non_alpha
from tableprep.plans import guided
from tableprep.plans.preparation import Preparation
from tableprep.plans.steps import (
    TYPE_PRESERVING_STEPS,
    Dates,
    Duration,
    Fill,
    Numbers,
    Scale,
    Text,
)
from tableprep.plans.stored import (
    CHANGES,
    prepare_and_save,
    prepare_by_month,
    prepare_csv,
)
from tableprep.plans.upsert import upsert_prepared
from tableprep.sources.locations import PathLike, output_folder, staged
from tableprep.sources.monthly import MONTHS_PER_PASS
from tableprep.sources.tables import read_table
from tableprep.sources.versions import VersionedFolder, read_result

RELEASE_YEAR_STEP = Dates("year", ["title_date"])
STRIP_TITLE_STEP = Text({"movie_title": "strip"})

_DERIVED_FILM_COLUMNS = {
    "title_date_year_extracted": "int",
    "normalized_budget": "double",
    "normalized_gross": "double",
}


def prepare_film_csv(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Run the main pipeline, which writes an analysis-ready table from the raw CSV exports.

    Imputes missing values, extracts the release year, cleans titles and scales budget and gross.
    """
    steps = [
        Fill(),
        RELEASE_YEAR_STEP,
        STRIP_TITLE_STEP,
        Scale(["budget", "gross"], "minmax"),
    ]
    output_dir = output_folder(spark, output, "prepared_films")
    with film_exports(spark, data_dir) as export_dir:
        prepared = prepare_csv(
            spark,
            export_dir,
            output_dir,
            steps,
            declared=FILMS_SCHEMA,
            width=len(FILMS_SCHEMA),
            keep_control_lines=True,
        )
    return conform_to_schema(prepared.table, FILMS_SCHEMA, _DERIVED_FILM_COLUMNS)


def prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute film runs, clean city names and standardize the run duration in days.

    Step order matters: the duration is computed from imputed dates and then scaled.
    """
    runs = read_table(spark, data_dir, "film_runs")
    duration_column = "start_date_end_date_duration"
    steps = [
        Fill(),
        Duration(["start_date", "end_date"]),
        Text({"city": "strip"}),
        Scale({duration_column: "zscore"}),
    ]
    prepared = guided.prepare(runs, steps, exclude=["run_id", "film_id"])
    return conform_to_schema(
        prepared.table,
        runs.schema,
        {duration_column: "int", scaled_name(duration_column): "double"},
    )


def prepare_by_advice(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Prepare and write the viewers table using the recommended settings for every step."""
    viewers = read_table(spark, data_dir, "viewers")
    output_dir = output_folder(spark, output, "prepared_viewers")
    prepared = prepare_and_save(
        viewers, output_dir, TYPE_PRESERVING_STEPS, exclude=["viewer_id"]
    )
    numeric_columns = [
        *select_numeric(viewers).drop("viewer_id").columns,
        "joined_on_year_extracted",
    ]
    derived_types = {"joined_on_year_extracted": "int"} | {
        scaled_name(name): "double" for name in numeric_columns
    }
    return conform_to_schema(prepared.table, viewers.schema, derived_types)


def prepare_recovering_numbers(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Run guided preparation on films, first parsing counts that are stored as strings.

    The counts are then imputed and scaled as numbers instead of being erased by text cleaning. The
    fitted steps are saved to ``output/state`` and reloaded to build the output table.
    """
    films = read_table(spark, data_dir, "films")
    output_dir = output_folder(spark, output, "recovered_films")
    steps = [Numbers(), Fill(), RELEASE_YEAR_STEP, Text(operation="strip"), Scale()]
    guided.prepare(films, steps, exclude=["film_id"]).preparation.save(
        spark, output_dir / "state"
    )
    prepared = Preparation.load(spark, output_dir / "state").apply(films)
    published = VersionedFolder(spark, output_dir).publish(prepared)

    template_df = films.withColumn("director_likes", F.lit(None).cast("bigint"))
    mismatched_columns = [
        name
        for name, dtype in template_df.dtypes
        if (name, dtype) not in published.dtypes
    ]
    return conform_to_schema(
        published.drop(*mismatched_columns),
        template_df.schema,
        _get_derived_column_types(template_df),
    )


def prepare_by_learned_advice(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Prepare and write the films table using recommendations learned from ``column_choices``.

    ``treated_columns`` lists the columns selected for date extraction, text cleaning or scaling.
    """
    films = read_table(spark, data_dir, "films")
    adviser = LearnedAdviser.fit(
        read_table(spark, data_dir, "column_choices"), dates_in_text=False
    )
    output_dir = output_folder(spark, output, "advised_films")
    prepared = prepare_and_save(
        films, output_dir, TYPE_PRESERVING_STEPS, ["film_id"], adviser=adviser
    )
    recommendations = (
        row for stage in prepared.preparation.stages[1:] for row in stage.advice.rows
    )
    treated_columns = sorted(
        row["column_name"] for row in recommendations if row["action"] != NONE
    )
    result = conform_to_schema(
        prepared.table, films.schema, _get_derived_column_types(films)
    )
    return result.withColumn(
        "treated_columns", F.lit(treated_columns).cast("array<string>")
    )


def prepare_nested_fields(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Impute, clean and scale tags and device fields, write the reviews and return those fields."""
    versioned_folder = VersionedFolder(
        spark, output_folder(spark, output, "nested_reviews")
    )
    published = versioned_folder.publish(
        prepare_nested(read_table(spark, data_dir, "reviews"))
    )
    device_columns = (
        F.col("device")[name].alias(f"device_{name}") for name in ("kind", "app_build")
    )
    return published.select(
        "review_id", "tags", *device_columns, "normalized_device_app_build"
    )


def prepare_screenings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: PathLike | None = None,
    months_per_pass: int = MONTHS_PER_PASS,
) -> DataFrame:
    """Prepare screenings and write them in monthly partitions so an interrupted run can resume.

    An interruption loses at most the ``months_per_pass`` partitions that were being written.
    """
    screenings = read_table(spark, data_dir, "screenings")
    columns_to_scale = ["tickets_sold", "snack_revenue"]
    steps = [
        Fill(threshold=0.5, strategy="min"),
        Dates("weekday", ["starts_at"]),
        Text({"projection": "strip"}),
        Scale(columns_to_scale, "zscore"),
    ]
    output_dir = output_folder(spark, output, "prepared_screenings")
    prepared = prepare_by_month(
        screenings,
        output_dir,
        "reported_at",
        steps,
        SCREENING_ID_COLUMNS,
        months_per_pass,
    )
    derived_types = {"starts_at_weekday_extracted": "string"} | {
        scaled_name(name): "double" for name in columns_to_scale
    }
    return conform_to_schema(prepared.table, screenings.schema, derived_types)


def prepare_joined_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join screenings to films and venues, impute missing values and add days since release.

    Fill values and the budget range reflect the joined rows, but are fitted on films and venues
    weighted by screening count so that the large join runs only once. Titles are likewise cleaned
    before the join rather than once per screening.
    """
    screenings = read_table(spark, data_dir, "screenings")
    films = read_table(spark, data_dir, "films")
    venues = read_table(spark, data_dir, "venues").select("venue_id", "seats")

    seats = weight_lookup_by_usage(screenings, venues, "venue_id", "n_reports")
    tickets = screenings.select("tickets_sold", F.lit(1).alias("n_reports"))
    film_lookup = films.select("film_id", "movie_title", "title_date", "budget")
    with staged(count_keys(screenings, "film_id", "n_reports")) as counts_by_film:
        budgets = film_lookup.join(counts_by_film, "film_id").select(
            "budget", "n_reports"
        )
        weighted = budgets.unionByName(seats, True).unionByName(tickets, True)
        fill_values = fit_modes(
            weighted, ["budget", "seats", "tickets_sold"], weight="n_reports"
        )
        budget_scaler = fit_scale(budgets, {"budget": "minmax"})
        with_films = lookup_join(
            screenings.select(*SCREENING_ID_COLUMNS, "starts_at", "tickets_sold"),
            strip_non_alpha(film_lookup, "movie_title"),
            "film_id",
            counts=counts_by_film,
        )
    return (
        with_films.transform(lookup_join, venues, "venue_id")
        .transform(fill_gaps, fill_values)
        .transform(date_duration, "title_date", "starts_at")
        .transform(budget_scaler.apply)
        .select(
            *SCREENING_ID_COLUMNS,
            "movie_title",
            "budget",
            "seats",
            "tickets_sold",
            "title_date_starts_at_duration",
            "normalized_budget",
        )
    )


def preparation_audit(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Impute films and clean titles, write them with a full audit log and return that log."""
    output_dir = output_folder(spark, output, "audited_films")
    films = read_table(spark, data_dir, "films")
    prepare_and_save(films, output_dir, [Fill(), STRIP_TITLE_STEP], audit_key="film_id")
    return read_result(spark, output_dir, CHANGES)


def fit_preparation_state(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Save drop decisions, fill values and statistics fitted on films, and return them reloaded."""
    films = read_table(spark, data_dir, "films")
    numeric_columns = select_numeric(films).drop("film_id").columns
    state_dir = output_folder(spark, output, "film_state")
    steps = [Fill(include_complete=True), Scale(numeric_columns)]
    Preparation.fit(films, steps, exclude=["film_id"]).save(spark, state_dir)
    return Preparation.load(spark, state_dir).column_state(spark)


def apply_saved_state(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Prepare film updates using only the saved state fitted on the films table."""
    scale_step = Scale({"budget": "minmax", "gross": "zscore"})
    steps = [
        Fill(include_complete=True),
        RELEASE_YEAR_STEP,
        STRIP_TITLE_STEP,
        scale_step,
    ]
    state_dir = output_folder(spark, output, "film_state")
    films = read_table(spark, data_dir, "films")
    Preparation.fit(films, steps, exclude=["film_id"]).save(spark, state_dir)

    updates = read_table(spark, data_dir, "film_updates").drop(
        "changed_at", "received_at"
    )
    prepared = Preparation.load(spark, state_dir).apply(updates)
    return conform_to_schema(prepared, updates.schema, _DERIVED_FILM_COLUMNS)


def upsert_prepared_films(
    spark: SparkSession, data_dir: str, *, output: PathLike | None = None
) -> DataFrame:
    """Upsert updates into the prepared film catalogue, handling late and duplicate records."""
    columns = ["movie_title", "title_date", "duration", "budget", "score"]
    fill_step = Fill(KEEP_ALL, include_complete=True)
    catalogue = upsert_prepared(
        read_table(spark, data_dir, "films").select("film_id", *columns),
        read_table(spark, data_dir, "film_updates"),
        output_folder(spark, output, "film_catalogue"),
        steps=[
            fill_step,
            RELEASE_YEAR_STEP,
            STRIP_TITLE_STEP,
            Scale({"budget": "minmax"}),
        ],
        key="film_id",
        version_order=FILM_VERSION_ORDER,
        received="received_at",
    )
    derived_columns = ["title_date_year_extracted", "normalized_budget"]
    return catalogue.select("film_id", "update_id", *columns, *derived_columns)


def _get_derived_column_types(films: DataFrame) -> dict[str, str]:
    year_column = "title_date_year_extracted"
    numeric_columns = [*select_numeric(films).drop("film_id").columns, year_column]
    return {year_column: "int"} | {
        scaled_name(name): "double" for name in numeric_columns
    }

"""Explicit schemas for the film, screening and review source data."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_FILM_TYPES = {
    "film_id": LongType(),
    "movie_title": StringType(),
    "num_critic_for_reviews": IntegerType(),
    "duration": IntegerType(),
    "director_likes": StringType(),
    "actor_3_likes": IntegerType(),
    "actor_1_likes": IntegerType(),
    "gross": LongType(),
    "num_voted_users": IntegerType(),
    "cast_total_likes": IntegerType(),
    "facenumber_in_poster": IntegerType(),
    "num_user_for_reviews": IntegerType(),
    "budget": IntegerType(),
    "title_date": DateType(),
    "actor_2_likes": IntegerType(),
    "score": DoubleType(),
    "title_year": IntegerType(),
    "alt_title": StringType(),
}

FILMS_SCHEMA = _schema(**_FILM_TYPES)

# Expected schema of a valid export: director_likes is an integer count, not a string.
STRICT_FILMS_SCHEMA = _schema(**_FILM_TYPES | {"director_likes": IntegerType()})

FILM_UPDATES_SCHEMA = _schema(
    update_id=LongType(),
    **_FILM_TYPES,
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

# A film's current version is the most recently modified one, regardless of arrival order.
FILM_VERSION_ORDER = ("changed_at", "update_id")

SCREENINGS_SCHEMA = _schema(
    screening_id=LongType(),
    film_id=LongType(),
    venue_id=LongType(),
    booked_on=DateType(),
    starts_at=TimestampNTZType(),
    settled_on=DateType(),
    reported_at=TimestampNTZType(),
    screen_no=ByteType(),
    tickets_sold=ShortType(),
    ticket_price=DecimalType(6, 2),
    snack_revenue=DoubleType(),
    occupancy=FloatType(),
    booking_fee=DoubleType(),
    refunds=IntegerType(),
    projection=StringType(),
    subtitled=BooleanType(),
    promo_code=StringType(),
)

SCREENING_ID_COLUMNS = ("screening_id", "film_id", "venue_id")
SCREENING_METRIC_COLUMNS = (
    "tickets_sold",
    "ticket_price",
    "snack_revenue",
    "occupancy",
)

REVIEW_TEXTS_SCHEMA = _schema(
    review_id=LongType(),
    posted_at=TimestampNTZType(),
    headline=StringType(),
    body=StringType(),
)

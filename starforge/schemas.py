"""Declared schemas of the raw inputs, the staging tables and the star tables.

Declaring the schema at read time avoids an inference pass over the input and
fixes column types no matter what a given batch of files happens to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One song file: a flat JSON object per song.
SONG_RECORD = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("num_songs", T.LongType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.LongType()),
    ]
)

# One listening-app event, with the field names and spellings of the JSON logs.
LOG_EVENT = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

LOG_EVENT_FIELDS = [f.name for f in LOG_EVENT.fields]

# The same event read with every field as text, so that a value of the wrong JSON
# kind never nulls its neighbours; typed afterwards with ``try_cast``.
LOG_EVENT_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in LOG_EVENT.fields])

# Staging table for events: the warehouse's declared column types.
STAGING_EVENTS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.IntegerType()),
    ]
)

# Fields of the delivered event CSV files, in their order.
EVENT_CSV = T.StructType(
    [f for f in LOG_EVENT.fields if f.name not in ("ts", "userAgent", "userId")]
    + [T.StructField("ts", T.DoubleType()), T.StructField("userId", T.StringType())]
)

# Staging table for songs.
STAGING_SONGS = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# The staging column names of the bulk JSON-path load: the i-th path fills the
# i-th column, whatever either is called.
STAGING_EVENTS_BY_PATH = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("iteminsession", T.IntegerType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionid", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("userid", T.IntegerType()),
    ]
)

# The JSON paths of the event log, in staging-column order.
EVENT_JSON_PATHS = [f"$.{name}" for name in LOG_EVENT_FIELDS]

# A raw arrival record as decoded from the monthly SAS files: numbers as doubles.
_ARRIVAL_TEXT = {"i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
                 "dtaddto", "gender", "insnum", "airline", "fltno", "visatype"}
RAW_ARRIVALS = T.StructType(
    [
        T.StructField(name, T.StringType() if name in _ARRIVAL_TEXT else T.DoubleType())
        for name in (
            "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
            "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
            "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
        )
    ]
)

# Keys of the star tables, used by the keyed loads and the constraint checks.
STAR_KEYS = {
    "songplays": ["songplay_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}

# Delivered side data: cities by race, monthly city temperatures, airports.
CITY_DEMOGRAPHICS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.LongType()),
        T.StructField("female_population", T.LongType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("number_of_veterans", T.LongType()),
        T.StructField("foreign_born", T.LongType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
CITY_TEMPERATURES = T.StructType(
    [
        T.StructField("dt", T.TimestampType()),
        T.StructField("AverageTemperature", T.DoubleType()),
        T.StructField("AverageTemperatureUncertainty", T.DoubleType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Latitude", T.StringType()),
        T.StructField("Longitude", T.StringType()),
    ]
)
AIRPORT_CODES = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "elevation_ft" else T.StringType())
        for name in (
            "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region", "municipality",
            "gps_code", "iata_code", "local_code", "coordinates",
        )
    ]
)

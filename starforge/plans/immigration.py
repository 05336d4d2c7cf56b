"""The immigration lake: cleaning of arrivals and their side data, code decoding,
validation and the reports over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import tables
from starforge.functions.dates import parse_compact_date, sas_days_to_date
from starforge.functions.geo import split_coordinates
from starforge.session import prepare

# Raw arrival field -> (fact column, kind).  Kinds: int and bigint drop any
# fraction; sasdate counts days since 1960-01-01; text is kept exactly; the two
# compact dates are parsed with their own patterns.
ARRIVAL_COLUMNS = [
    ("cicid", "cic_id", "bigint"),
    ("i94yr", "i94_year", "int"),
    ("i94mon", "i94_month", "int"),
    ("i94cit", "birth_country_code", "int"),
    ("i94res", "res_country_code", "int"),
    ("i94port", "admit_port", "text"),
    ("arrdate", "arrival_date", "sasdate"),
    ("i94mode", "trans_mode", "int"),
    ("i94addr", "arr_state", "text"),
    ("depdate", "departure_date", "sasdate"),
    ("i94bir", "immigrant_age", "int"),
    ("i94visa", "visa_code", "int"),
    ("count", "summary_stat", "int"),
    ("dtadfile", "file_add_date", "yyyyMMdd"),
    ("visapost", "visa_post", "text"),
    ("occup", "us_occupation", "text"),
    ("entdepa", "arr_flag", "text"),
    ("entdepd", "dep_flag", "text"),
    ("entdepu", "upd_flag", "text"),
    ("matflag", "match_flag", "text"),
    ("biryear", "birth_year", "int"),
    ("dtaddto", "admitted_until", "MMddyyyy"),
    ("gender", "gender", "text"),
    ("insnum", "ins_num", "text"),
    ("airline", "airline_code", "text"),
    ("admnum", "admit_num", "bigint"),
    ("fltno", "flight_num", "text"),
    ("visatype", "visa_type", "text"),
]


def _convert(source: str, kind: str) -> Column:
    c = F.col(source)
    if kind in ("int", "bigint"):
        return c.try_cast(kind)
    if kind == "sasdate":
        return sas_days_to_date(c)
    if kind in ("yyyyMMdd", "MMddyyyy"):
        return parse_compact_date(c, kind)
    return c


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Rename, cast and convert raw arrival records in one projection, then deduplicate."""
    return raw.select(*[_convert(s, k).alias(t) for s, t, k in ARRIVAL_COLUMNS]).distinct()


# Raw demographics field -> cleaned column.
DEMOGRAPHICS_RENAMES = [
    ("city", "city"),
    ("state", "state"),
    ("median_age", "median_age"),
    ("male_population", "male_population"),
    ("female_population", "female_population"),
    ("total_population", "total_population"),
    ("number_of_veterans", "num_of_veterans"),
    ("foreign_born", "foreign_born"),
    ("average_household_size", "avg_household_size"),
    ("state_code", "state_code"),
    ("race", "race"),
    ("count", "count"),
]

# Measures set to 0 when missing; foreign_born is left null on purpose.
DEMOGRAPHICS_ZERO_FILL = {
    "median_age": 0.0,
    "male_population": 0,
    "female_population": 0,
    "total_population": 0,
    "num_of_veterans": 0,
    "avg_household_size": 0.0,
    "count": 0,
}


def clean_demographics(raw: DataFrame, zero_fill: dict | None = None) -> DataFrame:
    """Rename, zero-fill missing measures (not foreign_born) and deduplicate."""
    renamed = raw.select(*[F.col(s).alias(t) for s, t in DEMOGRAPHICS_RENAMES])
    # Not fillna, which would replace NaN too.
    filled = {
        name: F.coalesce(name, F.lit(value).cast(renamed.schema[name].dataType))
        for name, value in (zero_fill or DEMOGRAPHICS_ZERO_FILL).items()
    }
    return renamed.withColumns(filled).distinct()


def clean_temperatures(raw: DataFrame) -> DataFrame:
    """Monthly city temperatures as dates and floats, months without a temperature dropped."""
    return (
        raw.where(F.col("AverageTemperature").isNotNull())
        .select(
            F.to_date("dt").alias("date_stamp"),
            F.col("AverageTemperature").cast("float").alias("avg_temp"),
            F.col("AverageTemperatureUncertainty").cast("float").alias("avg_temp_uncert"),
            F.col("City").alias("city"),
            F.col("Country").alias("country"),
            F.col("Latitude").alias("latitude"),
            F.col("Longitude").alias("longitude"),
        )
        .distinct()
    )


def clean_airports(raw: DataFrame) -> DataFrame:
    """Airports with numeric latitude and longitude split from ``"lon, lat"`` text."""
    lon, lat = split_coordinates("coordinates")
    return raw.select(
        F.col("ident").alias("airport_id"),
        F.col("type").alias("airport_type"),
        F.col("name").alias("airport_name"),
        "elevation_ft",
        F.col("continent").alias("continent_abbrv"),
        F.col("iso_country").alias("country_code"),
        F.col("iso_region").alias("region_code"),
        "municipality",
        "gps_code",
        "iata_code",
        "local_code",
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


# ------------------------------------------------------------------ decoding


def code_list(labels: DataFrame, domain: str, prefix: str) -> DataFrame:
    """One code list as (``{prefix}_code``, ``{prefix}_label``), codes and labels trimmed.

    Codes that differ in outer spaces only are one code, with the first of their labels.
    """
    return (
        labels.where(F.col("domain") == domain)
        .groupBy(F.trim("code").alias(f"{prefix}_code"))
        .agg(F.min(F.trim("label")).alias(f"{prefix}_label"))
    )


def decode_arrivals(arrivals: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Label country, port, mode, state and visa codes of cleaned arrivals.

    The code lists are a few hundred rows each; the joins are left joins that
    Spark broadcasts after measuring them.  A state code missing from its list
    takes the label of code '99'.  ``keep`` columns of the arrivals are carried
    through, so reports need not join the labels back to the arrivals.
    """
    a = arrivals.select(
        "cic_id",
        *keep,
        F.col("birth_country_code").cast("string").alias("_bc"),
        F.col("res_country_code").cast("string").alias("_rc"),
        F.trim("admit_port").alias("_port"),
        F.col("trans_mode").cast("string").alias("_mode"),
        F.col("visa_code").cast("string").alias("_visa"),
        F.trim("arr_state").alias("_state"),
    )
    country = code_list(labels, "country", "c")
    other_state = code_list(labels, "state", "o").where(F.col("o_code") == "99").select(F.col("o_label"))
    j = (
        a.join(country.withColumnsRenamed({"c_code": "_bc", "c_label": "birth_country"}), "_bc", "left")
        .join(country.withColumnsRenamed({"c_code": "_rc", "c_label": "res_country"}), "_rc", "left")
        .join(code_list(labels, "port", "p").withColumnsRenamed({"p_code": "_port", "p_label": "port"}), "_port", "left")
        .join(code_list(labels, "mode", "m").withColumnsRenamed({"m_code": "_mode", "m_label": "mode"}), "_mode", "left")
        .join(code_list(labels, "visa", "v").withColumnsRenamed({"v_code": "_visa", "v_label": "visa"}), "_visa", "left")
        .join(code_list(labels, "state", "s").withColumnsRenamed({"s_code": "_state", "s_label": "_state_label"}), "_state", "left")
    )
    fallback = other_state.agg(F.max("o_label")).scalar()
    state = F.when(F.col("_state").isNull(), F.lit(None)).otherwise(F.coalesce("_state_label", fallback))
    return j.select("cic_id", "birth_country", "res_country", "port", "mode", state.alias("state"), "visa", *keep)


def validate_arrivals(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Every broken rule of every cleaned arrival as (cic_id, reason); rows pass on unchanged."""
    countries = code_list(labels, "country", "c").select(F.col("c_code").alias("_bc"), F.lit(True).alias("_c_ok"))
    ports = code_list(labels, "port", "p").select(F.col("p_code").alias("_port"), F.lit(True).alias("_p_ok"))
    states = code_list(labels, "state", "s").select(F.col("s_code").alias("_state"), F.lit(True).alias("_s_ok"))
    a = arrivals.select(
        "cic_id",
        "arrival_date",
        "departure_date",
        "admitted_until",
        "immigrant_age",
        F.col("dtaddto_raw") if "dtaddto_raw" in arrivals.columns else F.lit(None).cast("string").alias("dtaddto_raw"),
        F.col("birth_country_code").cast("string").alias("_bc"),
        F.trim("admit_port").alias("_port"),
        F.trim("arr_state").alias("_state"),
    )
    j = a.join(countries, "_bc", "left").join(ports, "_port", "left").join(states, "_state", "left")
    rules = [
        ("departs_before_arrival", F.col("departure_date") < F.col("arrival_date")),
        (
            "bad_admitted_until",
            F.col("dtaddto_raw").isNotNull() & (F.col("dtaddto_raw") != "D/S") & F.col("admitted_until").isNull(),
        ),
        ("unknown_country", F.col("_bc").isNotNull() & F.col("_c_ok").isNull()),
        ("unknown_port", F.col("_port").isNotNull() & F.col("_p_ok").isNull()),
        ("unknown_state", F.col("_state").isNotNull() & F.col("_s_ok").isNull()),
        ("bad_age", F.col("immigrant_age") < 0),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return j.select("cic_id", F.explode(reasons).alias("reason"))


def clean_arrivals_with_raw_dates(raw: DataFrame) -> DataFrame:
    """Cleaned arrivals plus the raw ``dtaddto`` text, which validation needs."""
    cols = [_convert(s, k).alias(t) for s, t, k in ARRIVAL_COLUMNS]
    return raw.select(*cols, F.col("dtaddto").alias("dtaddto_raw")).distinct()


# ------------------------------------------------------------------ reports


def _load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.load(prepare(spark), root, name)


def arrivals_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_arrivals(_load(spark, root, "arrivals"))


def demographics_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_demographics(_load(spark, root, "city_demographics"))


def temperatures_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_temperatures(_load(spark, root, "city_temperatures"))


def airports_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_airports(_load(spark, root, "airport_codes"))


def arrivals_decoded(spark: SparkSession, root: str) -> DataFrame:
    return decode_arrivals(arrivals_clean(spark, root), _load(spark, root, "code_labels"))


def arrivals_validation(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals breaking a date or code rule, one row per broken rule."""
    arrivals = clean_arrivals_with_raw_dates(_load(spark, root, "arrivals"))
    return validate_arrivals(arrivals, _load(spark, root, "code_labels"))


DEFAULT_STATES = ("AK", "MA", "PA", "AL", "NY")


def arrivals_by_state_many_to_many(
    arrivals: DataFrame, demographics: DataFrame, states: Sequence[str] = DEFAULT_STATES
) -> DataFrame:
    """Arrivals and foreign-born population per state as the many-to-many join
    of arrivals and city rows counts them: n distinct arrival ids times d
    distinct foreign-born values (null counting once), and n times their sum.

    Both sides are aggregated to one row per state before the join, so the
    product is computed, never materialised.
    """
    states = list(states)
    a = (
        arrivals.where(F.col("arr_state").isin(states) & F.col("cic_id").isNotNull())
        .groupBy(F.col("arr_state").alias("state_code"))
        .agg(F.count_distinct("cic_id").alias("_n"))
    )
    d = (
        demographics.where(F.col("state_code").isin(states))
        .groupBy("state_code", "state")
        .agg(
            (F.count_distinct("foreign_born") + F.max(F.col("foreign_born").isNull().cast("int"))).alias("_d"),
            F.sum_distinct("foreign_born").alias("_s"),
        )
    )
    return (
        a.join(d, "state_code")
        .groupBy("state")
        .agg(
            F.sum(F.col("_n") * F.col("_d")).cast("long").alias("new_immigrant_count"),
            F.sum(F.col("_n") * F.col("_s")).cast("long").alias("foreign_born_by_state"),
        )
        .orderBy("state")
    )


def arrivals_by_state(spark: SparkSession, root: str, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    return arrivals_by_state_many_to_many(arrivals_clean(spark, root), demographics_clean(spark, root), states)


def arrivals_by_state_counted_once(
    arrivals: DataFrame, demographics: DataFrame, states: Sequence[str] = DEFAULT_STATES
) -> DataFrame:
    """Distinct arrivals per state, and one foreign-born figure per city (its
    largest non-null value) summed per state."""
    states = list(states)
    a = (
        arrivals.where(F.col("arr_state").isin(states))
        .groupBy(F.col("arr_state").alias("state_code"))
        .agg(F.count_distinct("cic_id").alias("_n"))
    )
    cities = (
        demographics.where(F.col("state_code").isin(states))
        .groupBy("state_code", "state", "city")
        .agg(F.max("foreign_born").alias("_fb"))
    )
    d = cities.groupBy("state_code", "state").agg(F.sum("_fb").alias("_fb"))
    return (
        a.join(d, "state_code")
        .groupBy("state")
        .agg(
            F.sum("_n").cast("long").alias("new_immigrant_count"),
            F.sum("_fb").cast("long").alias("foreign_born_by_state"),
        )
        .orderBy("state")
    )


def arrivals_by_state_corrected(
    spark: SparkSession, root: str, states: Sequence[str] = DEFAULT_STATES
) -> DataFrame:
    return arrivals_by_state_counted_once(arrivals_clean(spark, root), demographics_clean(spark, root), states)


def arrivals_by_state_and_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and mean age by decoded state and mode of travel."""
    j = decode_arrivals(arrivals_clean(spark, root), _load(spark, root, "code_labels"), keep=["immigrant_age"])
    return j.groupBy("state", "mode").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg(F.when(F.col("immigrant_age") >= 0, F.col("immigrant_age"))).alias("mean_age"),
    )


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per labelled port; unknown ports form one null group."""
    j = decode_arrivals(arrivals_clean(spark, root), _load(spark, root, "code_labels"), keep=["i94_month"])
    return j.groupBy("port", F.col("i94_month").alias("month")).agg(F.count(F.lit(1)).alias("arrivals"))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, departures and length of stay per visa type."""
    clean = arrivals_clean(spark, root)
    stay = F.datediff("departure_date", "arrival_date")
    valid = F.when(stay >= 0, stay)
    return clean.groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("departure_date").alias("departed"),
        F.avg(valid).alias("mean_stay_days"),
        F.max(valid).alias("max_stay_days"),
    )


def overstays(arrivals: DataFrame, labels: DataFrame, as_of: str) -> DataFrame:
    """Per country of birth and visa type: admissions that ended before ``as_of``, and who left late or not at all.

    Cleaned arrivals are counted by country code first, so only those counts meet the labels.
    """
    due = arrivals.where(F.col("admitted_until") < F.lit(as_of).cast("date"))
    by_code = due.groupBy(F.col("birth_country_code").cast("string").alias("c_code"), "visa_type").agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(F.col("departure_date") > F.col("admitted_until")).alias("left_late"),
        F.count_if(F.col("departure_date").isNull()).alias("not_left"),
    )
    counts = by_code.join(code_list(labels, "country", "c"), "c_code", "left").groupBy(
        F.col("c_label").alias("birth_country"), "visa_type"
    )
    return counts.agg(*(F.sum(c).alias(c) for c in ("due", "left_late", "not_left"))).withColumn(
        "overstay_share", (F.col("left_late") + F.col("not_left")) / F.col("due")
    )


def visitor_overstays(spark: SparkSession, root: str, as_of: str = "2016-12-31") -> DataFrame:
    return overstays(arrivals_clean(spark, root), _load(spark, root, "code_labels"), as_of)


def state_population_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per state: cities, population and foreign-born counted once per city, and race rows summed."""
    return state_populations(demographics_clean(spark, root))


def state_populations(demographics: DataFrame) -> DataFrame:
    """The state summary of cleaned demographics."""
    cities = demographics.groupBy("state_code", "city", "state").agg(
        F.max("total_population").alias("_pop"),
        F.max("foreign_born").alias("_fb"),
        F.sum("count").alias("_race"),
    )
    return cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("_pop").cast("long").alias("total_population"),
        F.sum("_fb").cast("long").alias("foreign_born"),
        F.sum("_race").cast("long").alias("race_count"),
    )


def state_profiles(demographics: DataFrame, arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Per state of the cleaned demographics: its population, arrivals and airports."""
    by_arrivals = arrivals.groupBy(F.col("arr_state").alias("state_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    in_us = airports.where(F.col("region_code").startswith("US-"))
    by_airports = in_us.groupBy(F.expr("substring(region_code, 4)").alias("state_code")).agg(F.count(F.lit(1)).alias("airports"))
    states = state_populations(demographics.where(F.col("state_code").isNotNull())).drop("race_count")
    return states.join(by_arrivals, "state_code", "left").join(by_airports, "state_code", "left").fillna(0, ["arrivals", "airports"])


def affinities(arrivals: DataFrame, labels: DataFrame, demographics: DataFrame) -> DataFrame:
    """How the states that a country's visitors go to differ in population from where all visitors go.

    Arrivals are counted per country and state first, so the joins with the races of
    a state see one row per pair, not per arrival.
    """
    by_race = demographics.groupBy("state_code", "race").agg(F.sum("count").alias("people"))
    total = F.sum("people").over(Window.partitionBy("state_code"))
    shares = by_race.withColumn("total", total).where("total <> 0").select("state_code", "race", (F.col("people") / F.col("total")).alias("share"))
    visits = (
        decode_arrivals(arrivals, labels, keep=["arr_state"])
        .where(F.col("birth_country").isNotNull())
        .groupBy("birth_country", F.col("arr_state").alias("state_code"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(shares.select("state_code").distinct(), "state_code", "left_semi")
    )
    countries = visits.groupBy("birth_country").agg(F.sum("n").alias("arrivals"))
    # A race without rows in a state has a share of 0 there, so the sums may leave it out.
    summed = visits.join(shares, "state_code").groupBy("birth_country", "race").agg(F.sum(F.col("n") * F.col("share")).alias("sum"))
    overall = summed.groupBy("race").agg(F.sum("sum").alias("all_sum"))
    races = shares.select("race").distinct().join(overall, "race", "left")
    everyone = countries.agg(F.sum("arrivals")).scalar()
    # Every country meets every race; both lists are as short as the code lists.
    pairs = countries.join(races, F.lit(True))
    race_share = F.coalesce("sum", F.lit(0.0)) / F.col("arrivals")
    overall_share = F.coalesce("all_sum", F.lit(0.0)) / everyone
    return (
        pairs.join(summed, (pairs["birth_country"] == summed["birth_country"]) & pairs["race"].eqNullSafe(summed["race"]), "left")
        .select(pairs["birth_country"], pairs["race"], "arrivals", race_share.alias("race_share"), overall_share.alias("overall_share"))
        .withColumn("affinity", F.when(F.col("overall_share") != 0, F.col("race_share") / F.col("overall_share")))
    )


def origin_destination_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Affinity of visitors from each country to states with a larger share of each race."""
    arrivals, demographics = arrivals_clean(spark, root), demographics_clean(spark, root)
    return affinities(arrivals, _load(spark, root, "code_labels"), demographics)


def country_yearly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean temperature per country from cleaned monthly city temperatures."""
    t = temperatures_clean(spark, root)
    return t.groupBy("country", F.year("date_stamp").alias("year")).agg(
        F.avg(F.col("avg_temp").cast("double")).alias("mean_temp"),
        F.count(F.lit(1)).alias("months"),
        F.count_distinct("city").alias("cities"),
    )


def cleaning_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated rows, null keys and null measures of each input, and rows after cleaning.

    Each input contributes two one-row aggregates (raw and cleaned) that are
    stacked and folded per table name.
    """
    specs = [
        ("arrivals", ["cicid"], "depdate", clean_arrivals),
        ("city_demographics", ["city", "state"], "foreign_born", clean_demographics),
        ("city_temperatures", ["dt"], "AverageTemperature", clean_temperatures),
        ("airport_codes", ["ident"], "elevation_ft", clean_airports),
    ]
    names = ["raw_rows", "distinct_rows", "null_key_rows", "null_measure_rows", "clean_rows"]
    parts = []
    for name, key, measure, cleaner in specs:
        raw = _load(spark, root, name)
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        raw_stats = {
            "raw_rows": F.count(F.lit(1)),
            "distinct_rows": F.count_distinct(F.struct(*raw.columns)),
            "null_key_rows": F.count_if(null_key),
            "null_measure_rows": F.count_if(F.col(measure).isNull()),
        }
        parts.append(
            raw.agg(
                F.lit(name).alias("table_name"),
                *[raw_stats.get(n, F.lit(None)).cast("long").alias(n) for n in names],
            )
        )
        parts.append(
            cleaner(raw).agg(
                F.lit(name).alias("table_name"),
                *[(F.count(F.lit(1)) if n == "clean_rows" else F.lit(None)).cast("long").alias(n) for n in names],
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    folded = stacked.groupBy("table_name").agg(*[F.max(n).alias(n) for n in names])
    return folded.select(
        "table_name",
        "raw_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "null_key_rows",
        "clean_rows",
        "null_measure_rows",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views.


def _sql_convert(source: str, target: str, kind: str) -> str:
    if kind in ("int", "bigint"):
        return f"TRY_CAST(trunc({source}) AS {'BIGINT' if kind == 'bigint' else 'INTEGER'}) AS {target}"
    if kind == "sasdate":
        return f"DATE '1960-01-01' + TRY_CAST(trunc({source}) AS INTEGER) AS {target}"
    if kind == "yyyyMMdd":
        return f"CAST(try_strptime({source}, '%Y%m%d') AS DATE) AS {target}"
    if kind == "MMddyyyy":
        return f"CAST(try_strptime({source}, '%m%d%Y') AS DATE) AS {target}"
    return f'"{source}" AS {target}'


CLEAN_ARRIVALS_SQL = (
    "SELECT DISTINCT "
    + ", ".join(_sql_convert(f'"{s}"' if s == "count" else s, t, k) for s, t, k in ARRIVAL_COLUMNS)
    + " FROM arrivals"
)

CLEAN_DEMOGRAPHICS_SQL = """
SELECT DISTINCT city, state, coalesce(median_age, 0) AS median_age, coalesce(male_population, 0) AS male_population,
       coalesce(female_population, 0) AS female_population, coalesce(total_population, 0) AS total_population,
       coalesce(number_of_veterans, 0) AS num_of_veterans, foreign_born,
       coalesce(average_household_size, 0) AS avg_household_size, state_code, race, coalesce("count", 0) AS "count"
FROM city_demographics
"""

CLEAN_TEMPERATURES_SQL = """
SELECT DISTINCT CAST(timezone('UTC', dt) AS DATE) AS date_stamp, CAST(AverageTemperature AS FLOAT) AS avg_temp,
       CAST(AverageTemperatureUncertainty AS FLOAT) AS avg_temp_uncert, City AS city, Country AS country,
       Latitude AS latitude, Longitude AS longitude
FROM city_temperatures WHERE AverageTemperature IS NOT NULL
"""

_PLAIN_DECIMAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

CLEAN_AIRPORTS_SQL = f"""
SELECT ident AS airport_id, type AS airport_type, name AS airport_name, elevation_ft, continent AS continent_abbrv,
       iso_country AS country_code, iso_region AS region_code, municipality, gps_code, iata_code, local_code,
       CASE WHEN regexp_full_match(lat_t, {_PLAIN_DECIMAL_SQL}) THEN CAST(lat_t AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(lon_t, {_PLAIN_DECIMAL_SQL}) THEN CAST(lon_t AS DOUBLE) END AS longitude
FROM (SELECT *,
        CASE WHEN strpos(coordinates, ', ') > 0 THEN substr(coordinates, 1, strpos(coordinates, ', ') - 1)
             ELSE coordinates END AS lon_t,
        CASE WHEN strpos(coordinates, ', ') > 0 THEN substr(coordinates, strpos(coordinates, ', ') + 2) END AS lat_t
      FROM airport_codes)
"""

_STATES_SQL = "('AK', 'MA', 'PA', 'AL', 'NY')"

STATE_ARRIVALS_MANY_TO_MANY_SQL = f"""
WITH a AS ({CLEAN_ARRIVALS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL}),
j AS (SELECT DISTINCT a.cic_id, d.state_code, d.state, d.foreign_born
      FROM a JOIN d ON a.arr_state = d.state_code WHERE a.arr_state IN {_STATES_SQL})
SELECT state, CAST(count(cic_id) AS BIGINT) AS new_immigrant_count,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born_by_state
FROM j GROUP BY state ORDER BY state
"""

STATE_ARRIVALS_COUNTED_ONCE_SQL = f"""
WITH a AS ({CLEAN_ARRIVALS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL}),
n AS (SELECT arr_state AS state_code, count(DISTINCT cic_id) AS n FROM a WHERE arr_state IN {_STATES_SQL} GROUP BY 1),
cities AS (SELECT state_code, state, city, max(foreign_born) AS fb FROM d WHERE state_code IN {_STATES_SQL} GROUP BY ALL),
s AS (SELECT state_code, state, sum(fb) AS fb FROM cities GROUP BY ALL)
SELECT s.state, CAST(sum(n.n) AS BIGINT) AS new_immigrant_count, CAST(sum(s.fb) AS BIGINT) AS foreign_born_by_state
FROM n JOIN s USING (state_code) GROUP BY s.state ORDER BY s.state
"""

STAY_LENGTH_SQL = f"""
WITH c AS ({CLEAN_ARRIVALS_SQL})
SELECT visa_type, count(*) AS arrivals, count(departure_date) AS departed,
       avg(CASE WHEN departure_date - arrival_date >= 0 THEN departure_date - arrival_date END) AS mean_stay_days,
       CAST(max(CASE WHEN departure_date - arrival_date >= 0 THEN departure_date - arrival_date END) AS INTEGER)
         AS max_stay_days
FROM c GROUP BY visa_type
"""

OVERSTAYS_SQL = f"""
WITH a AS ({CLEAN_ARRIVALS_SQL}),
d AS (SELECT (SELECT min(trim(label)) FROM code_labels WHERE domain = 'country'
              AND trim(code) = CAST(birth_country_code AS VARCHAR)) AS birth_country, *
      FROM a WHERE admitted_until < DATE '2016-12-31')
SELECT birth_country, visa_type, count(*) AS due, count(*) FILTER (WHERE departure_date > admitted_until) AS left_late,
       count(*) FILTER (WHERE departure_date IS NULL) AS not_left,
       count(*) FILTER (WHERE departure_date > admitted_until OR departure_date IS NULL) / count(*) AS overstay_share
FROM d GROUP BY birth_country, visa_type
"""

STATE_POPULATION_SQL = f"""
WITH d AS ({CLEAN_DEMOGRAPHICS_SQL}),
c AS (SELECT state_code, city, state, max(total_population) AS pop, max(foreign_born) AS fb, sum("count") AS races
      FROM d GROUP BY ALL)
SELECT state_code, count(*) AS cities, CAST(sum(pop) AS BIGINT) AS total_population,
       CAST(sum(fb) AS BIGINT) AS foreign_born, CAST(sum(races) AS BIGINT) AS race_count
FROM c GROUP BY state_code
"""

COUNTRY_YEAR_TEMPERATURE_SQL = f"""
WITH t AS ({CLEAN_TEMPERATURES_SQL})
SELECT country, CAST(year(date_stamp) AS INTEGER) AS year, avg(CAST(avg_temp AS DOUBLE)) AS mean_temp,
       count(*) AS months, count(DISTINCT city) AS cities
FROM t GROUP BY ALL
"""

_CODES_SQL = "SELECT trim(code) AS code, trim(label) AS label FROM code_labels WHERE domain = '{domain}'"

DECODED_ARRIVALS_SQL = f"""
WITH a AS ({CLEAN_ARRIVALS_SQL}),
c AS ({_CODES_SQL.format(domain='country')}), p AS ({_CODES_SQL.format(domain='port')}),
m AS ({_CODES_SQL.format(domain='mode')}), v AS ({_CODES_SQL.format(domain='visa')}),
s AS ({_CODES_SQL.format(domain='state')})
SELECT a.cic_id, bc.label AS birth_country, rc.label AS res_country, p.label AS port, m.label AS mode,
       CASE WHEN a.arr_state IS NULL THEN NULL
            ELSE coalesce(s.label, (SELECT max(label) FROM s WHERE code = '99')) END AS state,
       v.label AS visa
FROM a
LEFT JOIN c bc ON bc.code = CAST(a.birth_country_code AS VARCHAR)
LEFT JOIN c rc ON rc.code = CAST(a.res_country_code AS VARCHAR)
LEFT JOIN p ON p.code = trim(a.admit_port)
LEFT JOIN m ON m.code = CAST(a.trans_mode AS VARCHAR)
LEFT JOIN v ON v.code = CAST(a.visa_code AS VARCHAR)
LEFT JOIN s ON s.code = trim(a.arr_state)
"""

STATE_MODE_ARRIVALS_SQL = f"""
WITH d AS ({DECODED_ARRIVALS_SQL}), c AS ({CLEAN_ARRIVALS_SQL})
SELECT d.state, d.mode, count(*) AS arrivals,
       avg(CASE WHEN c.immigrant_age >= 0 THEN c.immigrant_age END) AS mean_age
FROM d JOIN c USING (cic_id) GROUP BY ALL
"""

PORT_MONTH_ARRIVALS_SQL = f"""
WITH d AS ({DECODED_ARRIVALS_SQL}), c AS ({CLEAN_ARRIVALS_SQL})
SELECT d.port, c.i94_month AS month, count(*) AS arrivals FROM d JOIN c USING (cic_id) GROUP BY ALL
"""

ARRIVAL_RULE_BREAKS_SQL = (
    "WITH a AS (SELECT DISTINCT "
    + ", ".join(_sql_convert(f'"{s}"' if s == "count" else s, t, k) for s, t, k in ARRIVAL_COLUMNS)
    + ", dtaddto AS dtaddto_raw FROM arrivals), "
    + f"c AS ({_CODES_SQL.format(domain='country')}), p AS ({_CODES_SQL.format(domain='port')}), "
    + f"s AS ({_CODES_SQL.format(domain='state')})"
    + """
SELECT cic_id, 'departs_before_arrival' AS reason FROM a WHERE departure_date < arrival_date
UNION ALL SELECT cic_id, 'bad_admitted_until' FROM a
  WHERE dtaddto_raw IS NOT NULL AND dtaddto_raw <> 'D/S' AND admitted_until IS NULL
UNION ALL SELECT cic_id, 'unknown_country' FROM a
  WHERE birth_country_code IS NOT NULL AND CAST(birth_country_code AS VARCHAR) NOT IN (SELECT code FROM c)
UNION ALL SELECT cic_id, 'unknown_port' FROM a
  WHERE admit_port IS NOT NULL AND trim(admit_port) NOT IN (SELECT code FROM p)
UNION ALL SELECT cic_id, 'unknown_state' FROM a
  WHERE arr_state IS NOT NULL AND trim(arr_state) NOT IN (SELECT code FROM s)
UNION ALL SELECT cic_id, 'bad_age' FROM a WHERE immigrant_age < 0
"""
)

CLEANING_PROFILE_SQL = f"""
SELECT 'arrivals' AS table_name, (SELECT count(*) FROM arrivals) AS raw_rows,
       (SELECT count(*) FROM arrivals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrivals)) AS repeated_rows,
       (SELECT count(*) FROM arrivals WHERE cicid IS NULL) AS null_key_rows,
       (SELECT count(*) FROM ({CLEAN_ARRIVALS_SQL})) AS clean_rows,
       (SELECT count(*) FROM arrivals WHERE depdate IS NULL) AS null_measure_rows
UNION ALL
SELECT 'city_demographics', (SELECT count(*) FROM city_demographics),
       (SELECT count(*) FROM city_demographics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)),
       (SELECT count(*) FROM city_demographics WHERE city IS NULL OR state IS NULL),
       (SELECT count(*) FROM ({CLEAN_DEMOGRAPHICS_SQL})),
       (SELECT count(*) FROM city_demographics WHERE foreign_born IS NULL)
UNION ALL
SELECT 'city_temperatures', (SELECT count(*) FROM city_temperatures),
       (SELECT count(*) FROM city_temperatures) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_temperatures)),
       (SELECT count(*) FROM city_temperatures WHERE dt IS NULL),
       (SELECT count(*) FROM ({CLEAN_TEMPERATURES_SQL})),
       (SELECT count(*) FROM city_temperatures WHERE AverageTemperature IS NULL)
UNION ALL
SELECT 'airport_codes', (SELECT count(*) FROM airport_codes),
       (SELECT count(*) FROM airport_codes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)),
       (SELECT count(*) FROM airport_codes WHERE ident IS NULL),
       (SELECT count(*) FROM ({CLEAN_AIRPORTS_SQL})),
       (SELECT count(*) FROM airport_codes WHERE elevation_ft IS NULL)
"""

AFFINITIES_SQL = f"""
WITH people AS (
  SELECT state_code, race, sum("count") AS people FROM ({CLEAN_DEMOGRAPHICS_SQL}) GROUP BY ALL),
states AS (SELECT state_code, sum(people) AS total FROM people GROUP BY ALL HAVING sum(people) <> 0),
grid AS (
  SELECT s.state_code, r.race, coalesce(p.people, 0) / s.total AS share
  FROM states s CROSS JOIN (SELECT DISTINCT race FROM people JOIN states USING (state_code)) r
  LEFT JOIN people p ON p.state_code = s.state_code AND p.race = r.race),
visits AS (
  SELECT d.birth_country, c.arr_state FROM ({CLEAN_ARRIVALS_SQL}) c JOIN ({DECODED_ARRIVALS_SQL}) d USING (cic_id)
  WHERE d.birth_country IS NOT NULL AND c.arr_state IN (SELECT state_code FROM states)),
overall AS (SELECT race, avg(share) AS overall_share FROM visits JOIN grid ON arr_state = state_code GROUP BY race)
SELECT birth_country, race, count(*) AS arrivals, avg(share) AS race_share, overall_share,
       avg(share) / nullif(overall_share, 0) AS affinity
FROM visits JOIN grid ON arr_state = state_code JOIN overall USING (race) GROUP BY birth_country, race, overall_share
"""

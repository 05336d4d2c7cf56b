"""Charts from stored daily counts do not depend on how the events were delivered."""

from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.charts import SONG_CHARTS_SQL, add_plays, read_charts, song_charts
from starforge.session import scratch_path
from tests.conftest import assert_same_rows, duck_connection


def test_charts_of_all_events_match_reference(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same_rows(song_charts(spark, root).collect(), duck_connection(root).execute(SONG_CHARTS_SQL).fetchall())


def test_deliveries_in_parts_late_and_repeated_give_the_same_charts(spark, odd):
    events = tables.load(spark, odd, "log_events")
    output = scratch_path(spark, "charts")
    day = F.floor(F.col("ts") / 86_400_000)
    late = F.pmod(F.xxhash64("ts", "sessionId"), F.lit(5)) == 0
    first = events.agg(F.min(day)).first()[0]
    for part in (
        events.where(day.between(first + 4, first + 6) & ~late),
        events.where((day > first + 15) & ~late),
        events.where(late),
        events.where(~late),
        events.limit(0),
    ):
        add_plays(part, output)
    assert_same_rows(read_charts(spark, output).collect(), duck_connection(odd).execute(SONG_CHARTS_SQL).fetchall())


def test_new_day_leaves_older_files(spark, odd):
    events = tables.load(spark, odd, "log_events")
    output = scratch_path(spark, "charts")
    last = events.select(F.max(F.floor(F.col("ts") / 86_400_000))).first()[0]
    newest = F.floor(F.col("ts") / 86_400_000) == last

    def files():
        return {r[0] for t in ("plays", "counts", "charts") for r in spark.read.parquet(f"{output}/{t}").select("_metadata.file_path").distinct().collect()}

    add_plays(events.where(~newest), output)
    before = files()
    add_plays(events.where(newest), output)
    assert before < files()

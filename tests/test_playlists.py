"""The stored playlist table: single daily loads, reruns, and lookups that read one bucket a day."""

import datetime as dt

from pyspark.sql import functions as F

from starforge import tables
from starforge.jobs.playlists import latest_sessions, load_day, playlist_rows, playlist_table, session_playlist
from starforge.session import scratch_path

FIELDS = ["artist", "song", "userId", "sessionId", "itemInSession", "firstName", "lastName", "ts"]
DAY = 86_400_000


def events(spark, rows):
    schema = "artist string, song string, userId string, sessionId long, itemInSession long, firstName string, lastName string, ts long"
    return spark.createDataFrame(rows, schema)


def test_daily_loads_replace_items_and_reruns_change_nothing(spark):
    location = scratch_path(spark, "playlists")
    # Made-up plays: a session past midnight, an item played again the next day, an unknown user.
    rows = playlist_rows(
        events(
            spark,
            [
                ("A", "one", "7", 1, 0, "Ann", "X", DAY - 10),
                ("A", "old", "7", 1, 1, "Ann", "X", DAY - 5),
                ("B", "new", "7", 1, 1, "Ann", "X", DAY + 5),
                ("B", "two", "8", 2, 0, "Bo", "Y", DAY - 3),
                ("C", "x", "", 3, 0, None, None, DAY),
                (None, "x", "7", 9, 0, "Ann", "X", 5 * DAY),
            ],
        )
    )
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    for day in (first, second, first):
        load_day(rows, location, day)
    songs = {(r.user_id, r.session_id, r.item_in_session, r.song) for r in latest_sessions(spark, location).collect()}
    assert songs == {(7, 1, 0, "one"), (7, 1, 1, "new"), (8, 2, 0, "two")}
    assert [r.song for r in session_playlist(spark, location, 7, 1).collect()] == ["one", "new"]
    assert spark.table(playlist_table(spark, location)).count() == 4


def test_table_is_found_at_its_location_again(spark, odd):
    location = scratch_path(spark, "playlists")
    rows = playlist_rows(tables.load(spark, odd, "log_events"))
    day = rows.agg(F.min("play_date")).first()[0]
    load_day(rows, location, day)
    before = sorted(map(tuple, latest_sessions(spark, location).collect()), key=repr)
    # The files outlive the catalog entry of this session.
    spark.sql(f"DROP TABLE {playlist_table(spark, location)}")
    assert before and sorted(map(tuple, latest_sessions(spark, location).collect()), key=repr) == before
    plan = session_playlist(spark, location, 7, 1)._jdf.queryExecution().toString()
    assert "SelectedBucketsCount: 1 out of 8" in plan

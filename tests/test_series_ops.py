"""Event markers go to their asset's series, or to all series."""

import datetime as dt

from tickframe.operators.series import mark_event


def test_market_wide_events_mark_every_series(spark):
    # Made-up quotes and events for the test.
    quotes = spark.createDataFrame(
        [(1, a, dt.date(2021, 1, d), float(d + a)) for a in (7, 8) for d in range(1, 11)],
        "venue_id bigint, asset_id bigint, trade_date date, close double",
    )
    events = spark.createDataFrame(
        [(1, 7, dt.date(2021, 1, 3), "fork"), (2, 8, dt.date(2021, 1, 5), "listing"),
         (3, 7, dt.date(2021, 1, 20), "upgrade"), (4, None, dt.date(2021, 1, 6), "halving")],
        "event_id bigint, asset_id bigint, event_date date, kind string",
    )
    marked = mark_event(quotes, events).orderBy("asset_id", "event_id").collect()
    assert [(r["asset_id"], r["event_id"]) for r in marked] == [(7, 1), (7, 3), (7, 4), (8, 2), (8, 4)]
    row = [r for r in marked if r["event_id"] == 4 and r["asset_id"] == 7][0]
    assert (row["rows_before"], row["rows_from"], row["first_close_from"]) == (5, 5, 13.0)

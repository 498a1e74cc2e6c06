"""Row selection, filtering and alignment of series.

Positions are 1-based row numbers within a series ordered by time; every
per-series selection is a window over ``partitionBy(series)`` so series never
affect each other and Spark can stop early (``WindowGroupLimit``) for top-n.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.schema import DAY, FEATURE_VALUES, PEER_ASSETS, PRICE_VOLUME, SERIES, TARGET_ASSET


def with_row_number(df: DataFrame, name: str = "rn", series=SERIES, order: str = DAY) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*series).orderBy(order)))


def head_rows(df: DataFrame, n: int = 5, series=SERIES, order: str = DAY) -> DataFrame:
    """The first ``n`` rows of every series, with their 1-based ``rn``."""
    return with_row_number(df, "rn", series, order).where(F.col("rn") <= n)


def tail_rows(df: DataFrame, n: int = 2191, series=SERIES, order: str = DAY) -> DataFrame:
    """The last ``n`` rows of every series, renumbered from 0 as ``row_index``."""
    back = Window.partitionBy(*series).orderBy(F.col(order).desc())
    whole = Window.partitionBy(*series)
    kept = F.least(F.count(F.lit(1)).over(whole), F.lit(n))
    out = df.withColumn("_rb", F.row_number().over(back)).where(F.col("_rb") <= n)
    return out.withColumn("row_index", (kept - F.col("_rb")).cast("int")).drop("_rb")


def slice_rows(df: DataFrame, start: int = 199, stop: int = 205, series=SERIES,
               order: str = DAY) -> DataFrame:
    """Rows at 0-based positions ``start <= i < stop`` as ``row_index``."""
    out = with_row_number(df, "_rn", series, order)
    out = out.where((F.col("_rn") > start) & (F.col("_rn") <= stop))
    return out.withColumn("row_index", (F.col("_rn") - 1).cast("int")).drop("_rn")


def filter_since(df: DataFrame, t: dt.date | str = "2020-01-01", order: str = DAY) -> DataFrame:
    """Rows at or after ``t``; a literal bound the scan can use."""
    return df.where(F.col(order) >= F.lit(t).cast("date"))


def filter_since_year(df: DataFrame, year: int = 2021, order: str = DAY) -> DataFrame:
    """Rows from calendar year ``year`` on, as a date bound (pushable)."""
    return df.where(F.col(order) >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))


def drop_columns(df: DataFrame, names: Sequence[str] = ("currency", "close", "Currency")) -> DataFrame:
    """Drop the named columns; names absent from the table are ignored."""
    present = [c for c in df.columns if c in set(names)]
    return df.drop(*present)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = FEATURE_VALUES) -> DataFrame:
    """Rows with every one of ``columns`` present."""
    return df.na.drop("any", subset=list(columns))


def complete_expr(columns: Sequence[str] = FEATURE_VALUES):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def select_features(df: DataFrame, features: Sequence[str], target: str = "close",
                    keys: Sequence[str] = SERIES + (DAY,)) -> DataFrame:
    """Keys, the ordered feature columns and the target."""
    return df.select(*keys, *features, target)


def select_series(quotes: DataFrame, assets: DataFrame,
                  symbols: Sequence[str] = ("KVR", "LMX", "TQZ")) -> DataFrame:
    """Full history of the assets whose trimmed symbol matches, ignoring case."""
    wanted = [s.strip().upper() for s in symbols]
    chosen = assets.where(F.upper(F.trim("symbol")).isin(wanted)).select("asset_id", "symbol")
    return quotes.join(chosen, "asset_id").select(
        "symbol", "venue_id", "asset_id", DAY, *PRICE_VOLUME
    )


def series_extent(quotes: DataFrame, series=SERIES, order: str = DAY) -> DataFrame:
    """First and last date, row count, lowest close and last close per series."""
    return quotes.groupBy(*series).agg(
        F.min(order).alias("first_date"),
        F.max(order).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("close").alias("min_close"),
        F.max_by("close", order).alias("last_close"),
    )


def qualify_columns(quotes: DataFrame, asset_id: int, symbol: str) -> DataFrame:
    """An asset's close under ``<symbol>_close`` (symbol trimmed, lower-cased)."""
    name = f"{symbol.strip().lower()}_close"
    return quotes.where(F.col("asset_id") == asset_id).select(
        "venue_id", DAY, F.col("close").alias(name)
    )


def _study_rows(df: DataFrame, target: int, peers: Sequence[int]) -> DataFrame:
    return df.where(F.col("asset_id").isin([target, *peers]))


def common_starts(quotes: DataFrame, target: int = TARGET_ASSET,
                  peers: Sequence[int] = PEER_ASSETS, order: str = DAY) -> DataFrame:
    """Per venue listing ``target``: the latest first date of target and peers.

    A small table of one row per venue, built by two partial aggregations.
    """
    firsts = _study_rows(quotes, target, peers).groupBy("venue_id", "asset_id").agg(
        F.min(order).alias("_first")
    )
    return (
        firsts.groupBy("venue_id")
        .agg(
            F.max("_first").alias("start_date"),
            F.max((F.col("asset_id") == target).cast("int")).alias("_has_target"),
        )
        .where(F.col("_has_target") == 1)
        .drop("_has_target")
    )


def align_common_start(quotes: DataFrame, target: int = TARGET_ASSET,
                       peers: Sequence[int] = PEER_ASSETS, order: str = DAY) -> DataFrame:
    """Rows of target and peer series on or after their venue's common start."""
    starts = common_starts(quotes, target, peers, order)
    rows = _study_rows(quotes, target, peers)
    return rows.join(starts, "venue_id").where(F.col(order) >= F.col("start_date"))


def peer_closes(quotes: DataFrame, peers: Sequence[int] = PEER_ASSETS, order: str = DAY) -> DataFrame:
    """One row per venue and day with ``close_<peer>`` for each peer present."""
    rows = quotes.where(F.col("asset_id").isin(list(peers)))
    return rows.groupBy("venue_id", order).agg(
        *[F.max(F.when(F.col("asset_id") == p, F.col("close"))).alias(f"close_{p}") for p in peers]
    )


def attach_peer_closes(quotes: DataFrame, target: int = TARGET_ASSET,
                       peers: Sequence[int] = PEER_ASSETS, order: str = DAY) -> DataFrame:
    """Target rows with each peer's same-venue, same-day close.

    One aggregation over (venue, day) of target and peer rows replaces a pivot
    and a join: a day appears when the target has a row on it, so target
    rows are never dropped or repeated.
    """
    rows = _study_rows(quotes, target, peers)
    is_target = F.col("asset_id") == target
    out = rows.groupBy("venue_id", order).agg(
        F.count_if(is_target).alias("_t"),
        F.max(F.when(is_target, F.col("close"))).alias("close"),
        *[F.max(F.when(F.col("asset_id") == p, F.col("close"))).alias(f"close_{p}") for p in peers],
    )
    return out.where(F.col("_t") > 0).drop("_t")


def multi_asset_rows(features: DataFrame, quotes: DataFrame, target: int = TARGET_ASSET,
                     peers: Sequence[int] = PEER_ASSETS, order: str = DAY) -> DataFrame:
    """Complete target feature rows from the common start, peer closes attached.

    The start is the latest of the target's first complete row and the peers'
    first current rows (uncleaned); peer closes stay NULL where absent.
    """
    target_rows = drop_incomplete(features.where(F.col("asset_id") == target))
    t_first = target_rows.groupBy("venue_id").agg(F.min(order).alias("_tf"))
    p_first = (
        quotes.where(F.col("asset_id").isin(list(peers)))
        .groupBy("venue_id")
        .agg(*[F.min(F.when(F.col("asset_id") == p, F.col(order))).alias(f"_pf{p}") for p in peers])
    )
    starts = t_first.join(p_first, "venue_id", "left").select(
        "venue_id",
        F.greatest("_tf", *[f"_pf{p}" for p in peers]).alias("start_date"),
    )
    kept = target_rows.join(starts, "venue_id").where(F.col(order) >= F.col("start_date"))
    return kept.join(peer_closes(quotes, peers, order), ["venue_id", order], "left").select(
        *features.columns, *[f"close_{p}" for p in peers]
    )


def mark_event(quotes: DataFrame, events: DataFrame, series=SERIES, order: str = DAY) -> DataFrame:
    """Place dated events on the series they concern.

    An event with an asset applies to that asset's series, one without to all
    series. Per series and event: rows before and from the event date, the
    lowest close (marker height) and the first close on or after the date.

    Events are merged into each series as marker rows and counted with running
    windows in one sorted pass, so quote rows are never multiplied by events.
    """
    ev = events.select("event_id", F.col("asset_id").alias("_ev_asset"), "event_date", "kind")
    series_list = quotes.groupBy(*series).agg(F.min("close").alias("marker_close"))
    by_asset = series_list.join(ev, F.col("_ev_asset") == F.col("asset_id"))
    # The result has a row for every series and market-wide event.
    market = series_list.crossJoin(ev.where(F.col("_ev_asset").isNull()))
    applying = by_asset.unionByName(market)
    markers = applying.select(
        *series,
        F.col("event_date").alias("_d"),
        F.lit(1).alias("_is_event"),
        "event_id",
        "event_date",
        "kind",
        "marker_close",
        F.lit(None).cast("double").alias("_close"),
    )
    rows = quotes.select(
        *series,
        F.col(order).alias("_d"),
        F.lit(0).alias("_is_event"),
        F.lit(None).cast("long").alias("event_id"),
        F.lit(None).cast("date").alias("event_date"),
        F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("double").alias("marker_close"),
        F.col("close").alias("_close"),
    )
    both = rows.unionByName(markers)
    # Newest first, and on one date quote rows before markers, so a marker's
    # running frame holds exactly the quote rows on or after its date.
    back = Window.partitionBy(*series).orderBy(F.col("_d").desc(), F.col("_is_event").asc())
    run = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_row = F.col("_is_event") == 0
    counted = both.select(
        "*",
        F.count_if(is_row).over(run).alias("rows_from"),
        F.last(F.when(is_row, F.struct(F.col("_close").alias("c"))), ignorenulls=True)
        .over(run)
        .alias("_next"),
        F.count_if(is_row).over(Window.partitionBy(*series)).alias("_total"),
    )
    return counted.where(F.col("_is_event") == 1).select(
        *series,
        "event_id",
        "event_date",
        "kind",
        (F.col("_total") - F.col("rows_from")).alias("rows_before"),
        "rows_from",
        "marker_close",
        F.col("_next.c").alias("first_close_from"),
    )

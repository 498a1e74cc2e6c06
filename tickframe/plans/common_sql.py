"""DuckDB SQL pieces shared by the reference queries of the jobs.

Tables are views named after the stored tables. These fragments restate the
jobs' definitions in plain SQL so that tests can compare results.
"""

# Current quotes: latest load per key, NaN as NULL, currency trimmed and upper-cased.
CURRENT_QUOTES_CTE = """
current_quotes AS (
  SELECT venue_id, asset_id, trade_date,
         arg_max_null(CASE WHEN isnan(open) THEN NULL ELSE open END, loaded_at) AS open,
         arg_max_null(CASE WHEN isnan(high) THEN NULL ELSE high END, loaded_at) AS high,
         arg_max_null(CASE WHEN isnan(low) THEN NULL ELSE low END, loaded_at) AS low,
         arg_max_null(CASE WHEN isnan(close) THEN NULL ELSE close END, loaded_at) AS close,
         arg_max_null(CASE WHEN isnan(volume) THEN NULL ELSE volume END, loaded_at) AS volume,
         arg_max_null(upper(trim(currency)), loaded_at) AS currency,
         max(loaded_at) AS loaded_at,
         min(loaded_at) AS first_loaded_at,
         CAST(count(DISTINCT loaded_at) AS INTEGER) AS versions
  FROM daily_quotes
  GROUP BY venue_id, asset_id, trade_date
)"""

# Window indicators and the EMA recursion (a recursive CTE walking each series
# row by row), joined into the feature table.
FEATURES_CTE = CURRENT_QUOTES_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY trade_date) AS rn
  FROM current_quotes
),
win1 AS (
  SELECT *,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200,
    close - lag(close) OVER w AS d,
    CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS daily_return,
    CASE WHEN close > lag(close) OVER w THEN 1 ELSE 0 END AS price_direction
  FROM numbered
  WINDOW w AS (PARTITION BY venue_id, asset_id ORDER BY trade_date),
         w50 AS (PARTITION BY venue_id, asset_id ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY venue_id, asset_id ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
win2 AS (
  SELECT *,
    CASE WHEN count(*) OVER w14 = 14 THEN avg(CASE WHEN d > 0 THEN d ELSE 0 END) OVER w14 END AS avg_gain,
    CASE WHEN count(*) OVER w14 = 14 THEN avg(CASE WHEN d < 0 THEN -d ELSE 0 END) OVER w14 END AS avg_loss,
    CASE WHEN count(daily_return) OVER w50 = 50 THEN stddev_samp(daily_return) OVER w50 * sqrt(50) END AS volatility
  FROM win1
  WINDOW w14 AS (PARTITION BY venue_id, asset_id ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY venue_id, asset_id ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
ema_rec AS (
  SELECT venue_id, asset_id, rn, close,
         close AS e12, close AS e26, close AS e50, close AS e200,
         CASE WHEN close IS NULL THEN NULL ELSE 0.0 END AS sig,
         0 AS gap
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.venue_id, n.asset_id, n.rn, n.close,
    CASE WHEN r.e12 IS NULL THEN n.close WHEN n.close IS NULL THEN r.e12
         WHEN r.gap = 0 THEN (1 - (2.0::DOUBLE/13)) * r.e12 + (2.0::DOUBLE/13) * n.close
         ELSE (pow(1 - (2.0::DOUBLE/13), r.gap + 1) * r.e12 + (2.0::DOUBLE/13) * n.close) / (pow(1 - (2.0::DOUBLE/13), r.gap + 1) + (2.0::DOUBLE/13)) END,
    CASE WHEN r.e26 IS NULL THEN n.close WHEN n.close IS NULL THEN r.e26
         WHEN r.gap = 0 THEN (1 - (2.0::DOUBLE/27)) * r.e26 + (2.0::DOUBLE/27) * n.close
         ELSE (pow(1 - (2.0::DOUBLE/27), r.gap + 1) * r.e26 + (2.0::DOUBLE/27) * n.close) / (pow(1 - (2.0::DOUBLE/27), r.gap + 1) + (2.0::DOUBLE/27)) END,
    CASE WHEN r.e50 IS NULL THEN n.close WHEN n.close IS NULL THEN r.e50
         WHEN r.gap = 0 THEN (1 - (2.0::DOUBLE/51)) * r.e50 + (2.0::DOUBLE/51) * n.close
         ELSE (pow(1 - (2.0::DOUBLE/51), r.gap + 1) * r.e50 + (2.0::DOUBLE/51) * n.close) / (pow(1 - (2.0::DOUBLE/51), r.gap + 1) + (2.0::DOUBLE/51)) END,
    CASE WHEN r.e200 IS NULL THEN n.close WHEN n.close IS NULL THEN r.e200
         WHEN r.gap = 0 THEN (1 - (2.0::DOUBLE/201)) * r.e200 + (2.0::DOUBLE/201) * n.close
         ELSE (pow(1 - (2.0::DOUBLE/201), r.gap + 1) * r.e200 + (2.0::DOUBLE/201) * n.close) / (pow(1 - (2.0::DOUBLE/201), r.gap + 1) + (2.0::DOUBLE/201)) END,
    NULL,
    CASE WHEN r.e12 IS NULL THEN 0 WHEN n.close IS NULL THEN r.gap + 1 ELSE 0 END
  FROM ema_rec r JOIN numbered n
    ON n.venue_id = r.venue_id AND n.asset_id = r.asset_id AND n.rn = r.rn + 1
),
macd_rows AS (
  SELECT venue_id, asset_id, rn, e50, e200, e12 - e26 AS macd,
         row_number() OVER (PARTITION BY venue_id, asset_id ORDER BY rn) AS k
  FROM ema_rec
),
sig_rec AS (
  SELECT venue_id, asset_id, rn, macd, macd AS sig FROM macd_rows WHERE rn = 1
  UNION ALL
  SELECT m.venue_id, m.asset_id, m.rn, m.macd,
         CASE WHEN s.sig IS NULL THEN m.macd ELSE 0.8 * s.sig + 0.2 * m.macd END
  FROM sig_rec s JOIN macd_rows m
    ON m.venue_id = s.venue_id AND m.asset_id = s.asset_id AND m.rn = s.rn + 1
),
features AS (
  SELECT w.venue_id, w.asset_id, w.trade_date, w.open, w.high, w.low, w.close, w.volume,
         w.sma_50, w.sma_200, e.e50 AS ema_50, e.e200 AS ema_200, e.macd, s.sig AS signal_line,
         CASE WHEN w.avg_loss > 0 THEN 100 - 100 / (1 + w.avg_gain / w.avg_loss)
              WHEN w.avg_gain > 0 THEN 100.0 END AS rsi,
         w.daily_return, w.volatility, CAST(w.price_direction AS INTEGER) AS price_direction,
         w.rn, w.avg_gain, w.avg_loss, w.d
  FROM win2 w
  JOIN macd_rows e USING (venue_id, asset_id, rn)
  JOIN sig_rec s USING (venue_id, asset_id, rn)
)"""

FEATURE_SELECT = """venue_id, asset_id, trade_date, open, high, low, close, volume, sma_50, sma_200,
  ema_50, ema_200, macd, signal_line, rsi, daily_return, volatility, price_direction"""

COMPLETE_FEATURES = """open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND sma_50 IS NOT NULL AND sma_200 IS NOT NULL AND ema_50 IS NOT NULL
  AND ema_200 IS NOT NULL AND macd IS NOT NULL AND signal_line IS NOT NULL AND rsi IS NOT NULL
  AND daily_return IS NOT NULL AND volatility IS NOT NULL AND price_direction IS NOT NULL"""


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH RECURSIVE`` followed by the given CTEs and the final query."""
    return "WITH RECURSIVE " + ",\n".join(c.strip() for c in ctes) + "\n" + body

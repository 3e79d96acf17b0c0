"""Stock price-bar jobs over the broker dump's ``stock_bars`` topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators import bars as ops
from lakeworks.session import prepare
from lakeworks.sources.files import read_table
from lakeworks.streaming.messages import latest_bars, price_bars


def bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per symbol and day, replays removed."""
    prepare(spark)
    return latest_bars(price_bars(read_table(spark, root, "broker_messages")))


def daily_range_volume(spark: SparkSession, root: str) -> DataFrame:
    """High, low, range and volume per symbol and day after removing replayed bars."""
    return ops.daily_range_volume(bars(spark, root))


def price_trend(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Daily return and direction of the close against its n-bar moving mean."""
    return ops.price_trend(bars(spark, root), n)


def support_resistance(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Support and resistance from the previous n bars of each symbol."""
    return ops.support_resistance(bars(spark, root), n)


def unusual_volume(spark: SparkSession, root: str, n: int = 20, z: float = 3.0) -> DataFrame:
    """Days whose volume is at least z sample deviations from the previous n bars' mean."""
    return ops.unusual_volume(bars(spark, root), n, z)


def volume_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation between trading volume and daily return for each symbol."""
    return ops.volume_return_correlation(bars(spark, root))


def resample_bars(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """``n`` bars drawn uniformly at random with replacement, as a replay feed would."""
    return ops.resample_rows(bars(spark, root).select(*ops.BAR_COLUMNS), n, seed)


BARS_CTE = """
WITH raw AS (
  SELECT "offset", timestamp AS broker_time, decode(value) AS v FROM broker_messages WHERE topic = 'stock_bars'),
parsed AS (
  SELECT "offset", broker_time, json_extract_string(v, '$.symbol') AS symbol,
         TRY_CAST(json_extract_string(v, '$.Date') AS DATE) AS Date,
         TRY_CAST(json_extract_string(v, '$.Open') AS DOUBLE) AS Open,
         TRY_CAST(json_extract_string(v, '$.High') AS DOUBLE) AS High,
         TRY_CAST(json_extract_string(v, '$.Low') AS DOUBLE) AS Low,
         TRY_CAST(json_extract_string(v, '$.Close') AS DOUBLE) AS Close,
         TRY_CAST(json_extract_string(v, '$.Volume') AS BIGINT) AS Volume
  FROM raw WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
bars AS (
  SELECT * FROM parsed WHERE symbol IS NOT NULL AND Date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, Date ORDER BY broker_time DESC, "offset" DESC) = 1)
"""

DAILY_RANGE_VOLUME_SQL = BARS_CTE + """
SELECT symbol, Date, High AS high, Low AS low, High - Low AS day_range, Volume AS volume FROM bars
"""

PRICE_TREND_SQL = BARS_CTE + """
, t AS (
  SELECT symbol, Date, Close AS close,
         lag(Close) OVER (PARTITION BY symbol ORDER BY Date) AS prev,
         AVG(Close) OVER (PARTITION BY symbol ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS moving_avg,
         lead(Date) OVER (PARTITION BY symbol ORDER BY Date) IS NULL AS is_latest
  FROM bars)
SELECT symbol, Date, close, CASE WHEN prev IS NOT NULL AND prev <> 0 THEN close / prev - 1 END AS daily_return,
       moving_avg,
       CASE WHEN close IS NULL OR moving_avg IS NULL THEN NULL WHEN close > moving_avg THEN 'up'
            WHEN close < moving_avg THEN 'down' ELSE 'flat' END AS direction, is_latest
FROM t
"""

SUPPORT_RESISTANCE_SQL = BARS_CTE + """
SELECT symbol, Date,
       MIN(Low) OVER (PARTITION BY symbol ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS support,
       MAX(High) OVER (PARTITION BY symbol ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS resistance
FROM bars
"""

UNUSUAL_VOLUME_SQL = BARS_CTE + """
, w AS (
  SELECT symbol, Date, Volume AS volume,
         AVG(CAST(Volume AS DOUBLE)) OVER p AS m, STDDEV_SAMP(CAST(Volume AS DOUBLE)) OVER p AS sd,
         COUNT(Volume) OVER p AS c
  FROM bars WINDOW p AS (PARTITION BY symbol ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
z AS (SELECT symbol, Date, volume, CASE WHEN c >= 2 AND sd <> 0 AND volume IS NOT NULL THEN (volume - m) / sd END AS z_score FROM w)
SELECT *, COALESCE(abs(z_score) >= 3, FALSE) AS is_unusual FROM z
"""

VOLUME_RETURN_CORRELATION_SQL = BARS_CTE + """
, r AS (
  SELECT symbol, CAST(Volume AS DOUBLE) AS v,
         CASE WHEN lag(Close) OVER (PARTITION BY symbol ORDER BY Date) <> 0
              THEN Close / lag(Close) OVER (PARTITION BY symbol ORDER BY Date) - 1 END AS ret
  FROM bars),
a AS (
  SELECT symbol, COUNT(*) FILTER (WHERE v IS NOT NULL AND ret IS NOT NULL) AS pairs,
         COVAR_SAMP(v, ret) FILTER (WHERE v IS NOT NULL AND ret IS NOT NULL) AS cov,
         STDDEV_SAMP(v) FILTER (WHERE v IS NOT NULL AND ret IS NOT NULL) AS sv,
         STDDEV_SAMP(ret) FILTER (WHERE v IS NOT NULL AND ret IS NOT NULL) AS sr
  FROM r GROUP BY symbol)
SELECT symbol, pairs, CASE WHEN pairs >= 2 AND sv <> 0 AND sr <> 0 THEN cov / (sv * sr) END AS correlation FROM a
"""

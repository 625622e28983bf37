"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each constant computes, over the landed tables registered as views under
their own names, the same rows as the job of the same name.  The test suite
compares the jobs with them; they document the jobs' semantics in a second,
independent form.
"""

from __future__ import annotations

# Cleaned bars: parsed wall clock, NaN prices to null, one row per (symbol, ts).
CLEAN_BARS = r"""
WITH typed AS (
  SELECT upper(trim(symbol)) AS symbol,
         CASE WHEN regexp_full_match(datetime, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2}))?([+-]\d{2}:\d{2})?')
              THEN try_strptime(substr(datetime, 1, 10) || ' ' || coalesce(nullif(substr(datetime, 12, 8), ''), '00:00:00'),
                                '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume,
         CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
         CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits
  FROM bars
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST,
         open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, dividends DESC NULLS LAST,
         stock_splits DESC NULLS LAST) AS rn
  FROM typed WHERE ts IS NOT NULL
)
SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits FROM ranked WHERE rn = 1
"""

LOAD_BARS = CLEAN_BARS

LATEST_BARS_PER_SYMBOL = f"""
WITH b AS ({CLEAN_BARS})
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS INTEGER) AS rn FROM b
) WHERE rn <= 260
"""

LIST_SYMBOLS = f"""
WITH b AS ({CLEAN_BARS})
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS rank, symbol
FROM (SELECT DISTINCT symbol FROM b ORDER BY symbol LIMIT 12)
"""

NEXT_TRADING_DAY = f"""
WITH b AS ({CLEAN_BARS}), d AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM b),
w AS (SELECT day, (isodow(day) - 1) AS wd FROM d)
SELECT day, CAST(day + INTERVAL (3 + 2 * floor((least(wd, 4) + 3) / 5) - greatest(wd - 4, 0)) DAY AS DATE) AS target_date
FROM w
"""

FORWARD_TARGETS = f"""
WITH b AS ({CLEAN_BARS}),
f AS (SELECT symbol, ts, close, lead(close, 3) OVER (PARTITION BY symbol ORDER BY ts) AS future_close FROM b)
SELECT symbol, ts, close, future_close, CAST(future_close > close AS INTEGER) AS direction,
       future_close / close - 1 AS forward_return
FROM f WHERE close IS NOT NULL AND close <> 0 AND future_close IS NOT NULL
"""

MOVING_AVERAGE_FORECAST = f"""
WITH b AS ({CLEAN_BARS}),
r AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn
      FROM b WHERE close IS NOT NULL),
a AS (SELECT symbol, avg(close) FILTER (WHERE rn <= 5) AS ma5, avg(close) FILTER (WHERE rn <= 20) AS ma20,
             max(close) FILTER (WHERE rn = 1) AS c, max(ts) AS last_ts
      FROM r GROUP BY symbol),
m AS (SELECT *, greatest(least(coalesce((ma5 - ma20) / nullif(ma20, 0), 0), 0.05), -0.05) AS mv FROM a)
SELECT symbol, c AS current_price, round(c * (1 + mv), 2) AS predicted_price,
       round(round(c * (1 + mv), 2) - c, 2) AS price_change, round(100 * mv, 2) AS price_change_pct,
       CASE WHEN mv > 0 THEN 'BUY' ELSE 'SELL' END AS signal, 0.5::DOUBLE AS confidence_score,
       'moving_average' AS method, CAST(last_ts AS DATE) AS last_day
FROM m
"""


# Window indicators over the cleaned bars; W(n) frames are the last n rows of a symbol.
PERIOD_RETURNS = f"""
WITH b AS ({CLEAN_BARS}),
l AS (SELECT symbol, ts, close,
             lag(close, 1) OVER w AS c1, lag(close, 3) OVER w AS c3, lag(close, 5) OVER w AS c5, lag(close, 10) OVER w AS c10
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, close / nullif(c1, 0) - 1 AS return_1, abs(close / nullif(c1, 0) - 1) AS abs_return_1,
       close / nullif(c3, 0) - 1 AS return_3, close / nullif(c5, 0) - 1 AS return_5, close / nullif(c10, 0) - 1 AS return_10
FROM l
"""

MOVING_AVERAGES = f"""
WITH b AS ({CLEAN_BARS}),
m AS (
  SELECT symbol, ts, close,
    CASE WHEN count(close) OVER (w ROWS 6 PRECEDING) >= 1 THEN avg(close) OVER (w ROWS 6 PRECEDING) END AS sma_7,
    CASE WHEN count(close) OVER (w ROWS 13 PRECEDING) >= 1 THEN avg(close) OVER (w ROWS 13 PRECEDING) END AS sma_14,
    CASE WHEN count(close) OVER (w ROWS 49 PRECEDING) >= 20 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
    CASE WHEN count(close) OVER (w ROWS 199 PRECEDING) >= 80 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS sma_200,
    CASE WHEN count(close) OVER (w ROWS 2 PRECEDING) = 3 THEN avg(close) OVER (w ROWS 2 PRECEDING) END AS sma_full_3,
    CASE WHEN count(close) OVER (w ROWS 4 PRECEDING) = 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS sma_full_5,
    CASE WHEN count(close) OVER (w ROWS 9 PRECEDING) = 10 THEN avg(close) OVER (w ROWS 9 PRECEDING) END AS sma_full_10,
    CASE WHEN count(close) OVER (w ROWS 19 PRECEDING) = 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS sma_full_20,
    CASE WHEN count(close) OVER (w ROWS 49 PRECEDING) = 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_full_50
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, sma_7, sma_14, sma_50, sma_200,
       close / nullif(sma_7, 0) AS close_sma_7, close / nullif(sma_14, 0) AS close_sma_14,
       close / nullif(sma_50, 0) AS close_sma_50, close / nullif(sma_200, 0) AS close_sma_200,
       sma_full_3, sma_full_5, sma_full_10, sma_full_20, sma_full_50,
       close / nullif(sma_full_3, 0) AS close_sma_full_3, close / nullif(sma_full_5, 0) AS close_sma_full_5,
       close / nullif(sma_full_10, 0) AS close_sma_full_10, close / nullif(sma_full_20, 0) AS close_sma_full_20,
       close / nullif(sma_full_50, 0) AS close_sma_full_50
FROM m
"""

AVERAGE_TRUE_RANGE = f"""
WITH b AS ({CLEAN_BARS}),
t AS (SELECT symbol, ts,
        CASE WHEN high - low IS NULL AND abs(high - lag(close) OVER w) IS NULL AND abs(low - lag(close) OVER w) IS NULL THEN NULL
             ELSE greatest(coalesce(high - low, -1e308), coalesce(abs(high - lag(close) OVER w), -1e308),
                           coalesce(abs(low - lag(close) OVER w), -1e308)) END AS true_range
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, true_range,
       avg(true_range) OVER (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING) AS atr_14
FROM t
"""

ROLLING_VOLATILITY = f"""
WITH b AS ({CLEAN_BARS}),
r AS (SELECT symbol, ts, close, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r FROM b)
SELECT symbol, ts,
  CASE WHEN count(r) OVER (w ROWS 6 PRECEDING) >= 2 THEN stddev_samp(r) OVER (w ROWS 6 PRECEDING) END AS volatility_7,
  CASE WHEN count(r) OVER (w ROWS 9 PRECEDING) = 10 THEN stddev_samp(r) OVER (w ROWS 9 PRECEDING) END AS volatility_10,
  CASE WHEN count(close) OVER (w ROWS 4 PRECEDING) = 5 THEN stddev_samp(close) OVER (w ROWS 4 PRECEDING) END AS close_std_5
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY ts)
"""

STOCHASTIC_OSCILLATOR = f"""
WITH b AS ({CLEAN_BARS}),
k AS (SELECT symbol, ts,
        100 * (close - CASE WHEN count(low) OVER w14 = 14 THEN min(low) OVER w14 END)
            / nullif(CASE WHEN count(high) OVER w14 = 14 THEN max(high) OVER w14 END
                     - CASE WHEN count(low) OVER w14 = 14 THEN min(low) OVER w14 END, 0) AS stoch_k
      FROM b WINDOW w14 AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING))
SELECT symbol, ts, stoch_k,
       CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
FROM k WINDOW w3 AS (PARTITION BY symbol ORDER BY ts ROWS 2 PRECEDING)
"""

WILLIAMS_R = f"""
WITH b AS ({CLEAN_BARS}),
x AS (SELECT symbol, ts, close,
        CASE WHEN count(low) OVER w = 14 THEN min(low) OVER w END AS ll,
        CASE WHEN count(high) OVER w = 14 THEN max(high) OVER w END AS hh
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING))
SELECT symbol, ts, -100 * (hh - close) / nullif(hh - ll, 0) AS williams_r FROM x
"""

SUPPORT_RESISTANCE = f"""
WITH b AS ({CLEAN_BARS}),
x AS (SELECT symbol, ts, close,
        CASE WHEN count(low) OVER w = 20 THEN min(low) OVER w END AS support_level,
        CASE WHEN count(high) OVER w = 20 THEN max(high) OVER w END AS resistance_level
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING))
SELECT symbol, ts, support_level, resistance_level,
       (close - support_level) / nullif(close, 0) AS support_distance,
       (resistance_level - close) / nullif(close, 0) AS resistance_distance
FROM x
"""

CHANGE_POINT_SCORES = f"""
WITH b AS ({CLEAN_BARS}),
x AS (SELECT symbol, ts, close,
        CASE WHEN count(close) OVER w = 10 THEN avg(close) OVER w END AS m
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 9 PRECEDING))
SELECT symbol, ts, abs(close - m) / nullif(m + 1e-8, 0) AS change_point_score FROM x
"""

RANGE_POSITION_52W = f"""
WITH b AS ({CLEAN_BARS}),
x AS (SELECT symbol, ts, close,
        CASE WHEN count(high) OVER w >= 60 THEN max(high) OVER w END AS high_252,
        CASE WHEN count(low) OVER w >= 60 THEN min(low) OVER w END AS low_252
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS 251 PRECEDING))
SELECT symbol, ts, high_252, low_252, (close - low_252) / nullif(high_252 - low_252, 0) AS price_pct_252 FROM x
"""

CALENDAR_FEATURES = f"""
WITH b AS ({CLEAN_BARS}), d AS (SELECT symbol, ts, CAST(ts AS DATE) AS day FROM b)
SELECT symbol, ts, CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(month(day) AS INTEGER) AS month,
       CAST(quarter(day) AS INTEGER) AS quarter, CAST(dayofyear(day) AS INTEGER) AS day_of_year,
       CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(day(day) = 1 AS INTEGER) AS is_month_start,
       CAST(day = last_day(day) AS INTEGER) AS is_month_end,
       sin(2 * pi() * dayofyear(day) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(day) / 365.25) AS doy_cos,
       sin(2 * pi() * month(day) / 12.0) AS month_sin, cos(2 * pi() * month(day) / 12.0) AS month_cos
FROM d
"""

DRIFT_FORECAST = f"""
WITH b AS ({CLEAN_BARS}),
r AS (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM b WHERE close IS NOT NULL),
a AS (SELECT symbol, max(close) FILTER (WHERE rn = 1) AS c, avg(close) FILTER (WHERE rn BETWEEN 2 AND 6) AS m,
             count(*) FILTER (WHERE rn <= 6) AS n FROM r GROUP BY symbol),
p AS (SELECT symbol, c, CASE WHEN n >= 6 AND m <> 0 THEN round(c * (1 + 0.2 * (c - m) / m), 2) ELSE c END AS predicted FROM a)
SELECT symbol, c AS current_price, predicted AS predicted_price, round(predicted - c, 2) AS price_change,
       CASE WHEN c = 0 THEN 0.0 ELSE round(100 * round(predicted - c, 2) / c, 2) END AS price_change_pct,
       CAST(NULL AS VARCHAR) AS signal, 'low' AS confidence, 'drift' AS method
FROM p
"""

CHART_HISTORY_WINDOW = f"""
WITH b AS ({CLEAN_BARS}),
r AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM forecast_requests
      WHERE symbol IS NOT NULL AND trim(symbol) <> '')
SELECT b.* FROM b WHERE symbol IN (SELECT symbol FROM r)
  AND ts >= TIMESTAMP '2024-08-13 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
"""

# Stand-in predictions and their evaluation.
BASELINE_PREDICTIONS = f"""
WITH b AS ({CLEAN_BARS}),
x AS (SELECT symbol, ts, close, lead(close) OVER w AS actual,
        avg(close) OVER (w ROWS 4 PRECEDING) AS m5, lag(close, 5) OVER w AS c5
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
y AS (SELECT *, close / nullif(c5, 0) - 1 AS r5 FROM x),
m AS (
  SELECT symbol, ts, 'last_close' AS model, close, actual, close AS predicted, r5 FROM y
  UNION ALL SELECT symbol, ts, 'mean_5', close, actual, m5, r5 FROM y
  UNION ALL SELECT symbol, ts, 'drift', close, actual, close + (close - c5) / 5, r5 FROM y)
SELECT symbol, ts, model, CASE WHEN ts < TIMESTAMP '2024-01-01' THEN 'train' ELSE 'test' END AS split,
       close, actual, predicted, CAST(actual > close AS INTEGER) AS label,
       CASE WHEN r5 IS NULL THEN 0.5 ELSE round(least(greatest(0.5 + 5 * r5, 0.0), 1.0), 2) END AS p_up
FROM m WHERE close IS NOT NULL AND actual IS NOT NULL AND predicted IS NOT NULL
"""

REGRESSION_METRICS = f"""
WITH p AS ({BASELINE_PREDICTIONS}),
a AS (SELECT model,
        sqrt(avg(power(predicted - actual, 2)) FILTER (WHERE split = 'train')) AS train_rmse,
        sqrt(avg(power(predicted - actual, 2)) FILTER (WHERE split = 'test')) AS test_rmse,
        1 - avg(power(predicted - actual, 2)) FILTER (WHERE split = 'train') / nullif(var_pop(actual) FILTER (WHERE split = 'train'), 0) AS train_r2,
        1 - avg(power(predicted - actual, 2)) FILTER (WHERE split = 'test') / nullif(var_pop(actual) FILTER (WHERE split = 'test'), 0) AS test_r2
      FROM p GROUP BY model),
r AS (SELECT *, train_rmse / nullif(test_rmse, 0) AS rmse_ratio FROM a)
SELECT model, train_rmse, test_rmse, train_r2, test_r2, rmse_ratio,
  CASE WHEN rmse_ratio < 0.1 THEN 'severe overfit' WHEN rmse_ratio < 0.3 THEN 'moderate overfit'
       WHEN rmse_ratio < 0.7 THEN 'good' ELSE 'excellent' END AS fit_rating,
  CASE WHEN test_r2 > 0.9 THEN 'excellent' WHEN test_r2 > 0.8 THEN 'very good' WHEN test_r2 > 0.7 THEN 'good'
       ELSE 'needs improvement' END AS r2_rating
FROM r
"""

ROC_AUC = f"""
WITH p AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE model = 'drift'),
c AS (SELECT split, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
      FROM p GROUP BY split),
pairs AS (SELECT a.split, sum(CASE WHEN a.p_up > b.p_up THEN 1.0 WHEN a.p_up = b.p_up THEN 0.5 ELSE 0 END) AS u
          FROM p a JOIN p b ON a.split = b.split AND a.label = 1 AND b.label = 0 GROUP BY a.split)
SELECT c.split, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc
FROM c LEFT JOIN pairs USING (split)
"""

DIRECTION_METRICS = f"""
WITH p AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE split = 'test'),
d AS (SELECT model, coalesce(CAST(actual > lag(actual) OVER w AS INTEGER), 0) AS y,
             coalesce(CAST(predicted > lag(actual) OVER w AS INTEGER), 0) AS yhat
      FROM p WINDOW w AS (PARTITION BY model, symbol ORDER BY ts)),
c AS (SELECT model, count(*) AS rows,
        count(*) FILTER (WHERE y = 1 AND yhat = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1)::DOUBLE AS fp,
        count(*) FILTER (WHERE y = 1 AND yhat = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0)::DOUBLE AS tn
      FROM d GROUP BY model),
s AS (SELECT *,
        coalesce(tp / nullif(tp + fp, 0), 0) AS pu, coalesce(tp / nullif(tp + fn, 0), 0) AS ru,
        coalesce(tn / nullif(tn + fn, 0), 0) AS pd, coalesce(tn / nullif(tn + fp, 0), 0) AS rd FROM c),
f AS (SELECT *, coalesce(2 * pu * ru / nullif(pu + ru, 0), 0) AS fu, coalesce(2 * pd * rd / nullif(pd + rd, 0), 0) AS fd FROM s)
SELECT model, rows, coalesce((tp + tn) / nullif(rows, 0), 0) AS accuracy,
       coalesce((pd * (tn + fp) + pu * (tp + fn)) / nullif(rows, 0), 0) AS precision_weighted,
       coalesce((rd * (tn + fp) + ru * (tp + fn)) / nullif(rows, 0), 0) AS recall_weighted,
       coalesce((fd * (tn + fp) + fu * (tp + fn)) / nullif(rows, 0), 0) AS f1_weighted
FROM f
"""

DATASET_PROFILE = r"""
WITH bars_p AS (
  SELECT 'bars' AS table_name, count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT datetime) AS distinct_times,
    min(CASE WHEN regexp_full_match(datetime, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2}))?([+-]\d{2}:\d{2})?')
             THEN try_strptime(substr(datetime, 1, 10) || ' ' || coalesce(nullif(substr(datetime, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') END) AS first_ts,
    max(CASE WHEN regexp_full_match(datetime, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2}))?([+-]\d{2}:\d{2})?')
             THEN try_strptime(substr(datetime, 1, 10) || ' ' || coalesce(nullif(substr(datetime, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') END) AS last_ts,
    sum((symbol IS NULL)::INT + (datetime IS NULL)::INT + (open IS NULL OR isnan(open))::INT + (high IS NULL OR isnan(high))::INT
        + (low IS NULL OR isnan(low))::INT + (close IS NULL OR isnan(close))::INT + (volume IS NULL)::INT
        + (dividends IS NULL OR isnan(dividends))::INT + (stock_splits IS NULL OR isnan(stock_splits))::INT) AS missing_cells
  FROM bars),
bars_d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM bars)),
posts_p AS (
  SELECT 'posts' AS table_name, count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT datetime) AS distinct_times,
    min(CASE WHEN regexp_full_match(datetime, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2}))?([+-]\d{2}:\d{2})?')
             THEN try_strptime(substr(datetime, 1, 10) || ' ' || coalesce(nullif(substr(datetime, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') END) AS first_ts,
    max(CASE WHEN regexp_full_match(datetime, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2}))?([+-]\d{2}:\d{2})?')
             THEN try_strptime(substr(datetime, 1, 10) || ' ' || coalesce(nullif(substr(datetime, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') END) AS last_ts,
    sum((post_id IS NULL)::INT + (symbol IS NULL)::INT + (datetime IS NULL)::INT + (text IS NULL)::INT + (likes IS NULL)::INT
        + (retweets IS NULL)::INT + (replies IS NULL)::INT + (quotes IS NULL)::INT) AS missing_cells
  FROM posts),
posts_d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM posts))
SELECT table_name, rows, symbols, distinct_times, first_ts, last_ts, missing_cells, rows - d AS duplicate_rows FROM bars_p, bars_d
UNION ALL
SELECT table_name, rows, symbols, distinct_times, first_ts, last_ts, missing_cells, rows - d FROM posts_p, posts_d
"""


TEST_DIRECTIONS = f"""
SELECT *, coalesce(CAST(actual > lag(actual) OVER w AS INTEGER), 0) AS y,
          coalesce(CAST(predicted > lag(actual) OVER w AS INTEGER), 0) AS yhat
FROM ({BASELINE_PREDICTIONS}) WHERE split = 'test'
WINDOW w AS (PARTITION BY model, symbol ORDER BY ts)
"""

CLASSIFICATION_METRICS = f"""
WITH p AS (SELECT label AS y, CAST(p_up > 0.5 AS INTEGER) AS yhat FROM ({BASELINE_PREDICTIONS})
           WHERE model = 'drift' AND split = 'test'),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE y = 1 AND yhat = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0)::DOUBLE AS tn FROM p),
s AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_up, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_up,
             coalesce(tn / nullif(tn + fn, 0), 0) AS precision_down, coalesce(tn / nullif(tn + fp, 0), 0) AS recall_down,
             tp + fn AS support_up, tn + fp AS support_down, tp + fp + fn + tn AS n FROM c),
f AS (SELECT *, coalesce(2 * precision_up * recall_up / nullif(precision_up + recall_up, 0), 0) AS f1_up,
             coalesce(2 * precision_down * recall_down / nullif(precision_down + recall_down, 0), 0) AS f1_down FROM s),
m AS (SELECT coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy, (recall_down + recall_up) / 2 AS balanced_accuracy,
             (recall_down + recall_up) / 2 - 0.5 AS lift, precision_down, recall_down, f1_down, support_down,
             precision_up, recall_up, f1_up, support_up,
             (precision_down + precision_up) / 2 AS precision_macro, (recall_down + recall_up) / 2 AS recall_macro,
             (f1_down + f1_up) / 2 AS f1_macro,
             coalesce((precision_down * support_down + precision_up * support_up) / nullif(n, 0), 0) AS precision_weighted,
             coalesce((recall_down * support_down + recall_up * support_up) / nullif(n, 0), 0) AS recall_weighted,
             coalesce((f1_down * support_down + f1_up * support_up) / nullif(n, 0), 0) AS f1_weighted FROM f)
UNPIVOT m ON COLUMNS(*) INTO NAME metric VALUE value
"""

ERROR_THRESHOLD_SWEEP = f"""
WITH d AS ({TEST_DIRECTIONS}),
t AS (SELECT * FROM (VALUES (1), (2), (5), (10)) v(threshold_pct)),
j AS (SELECT d.model, t.threshold_pct, d.y, d.yhat, abs(d.predicted - d.actual) / (d.actual + 1e-8) < t.threshold_pct / 100.0 AS ok
      FROM d, t),
c AS (SELECT model, threshold_pct, count(*) FILTER (WHERE ok) AS rows,
        count(*) FILTER (WHERE ok AND y = 1 AND yhat = 1)::DOUBLE AS tp, count(*) FILTER (WHERE ok AND y = 0 AND yhat = 1)::DOUBLE AS fp,
        count(*) FILTER (WHERE ok AND y = 1 AND yhat = 0)::DOUBLE AS fn, count(*) FILTER (WHERE ok AND y = 0 AND yhat = 0)::DOUBLE AS tn
      FROM j GROUP BY model, threshold_pct),
s AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pu, coalesce(tp / nullif(tp + fn, 0), 0) AS ru,
             coalesce(tn / nullif(tn + fn, 0), 0) AS pd, coalesce(tn / nullif(tn + fp, 0), 0) AS rd FROM c),
f AS (SELECT *, coalesce(2 * pu * ru / nullif(pu + ru, 0), 0) AS fu, coalesce(2 * pd * rd / nullif(pd + rd, 0), 0) AS fd FROM s)
SELECT model, CAST(threshold_pct AS INTEGER) AS threshold_pct, rows,
       CASE WHEN rows > 0 THEN (tp + tn) / rows END AS accuracy,
       CASE WHEN rows > 0 THEN (fd * (tn + fp) + fu * (tp + fn)) / rows END AS f1_weighted
FROM f
"""

MODEL_LEADERBOARD = f"""
WITH p AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE split = 'test'),
a AS (SELECT model, sqrt(avg(power(predicted - actual, 2))) AS rmse,
             1 - avg(power(predicted - actual, 2)) / nullif(var_pop(actual), 0) AS r2,
             stddev_pop(predicted) / nullif(avg(predicted), 0) AS stability FROM p GROUP BY model),
d AS ({DIRECTION_METRICS}),
j AS (SELECT a.*, d.accuracy, d.f1_weighted FROM a JOIN d USING (model))
SELECT model, rmse, r2, accuracy, f1_weighted,
       100 * ((SELECT rmse FROM j WHERE model = 'last_close') - rmse) / nullif((SELECT rmse FROM j WHERE model = 'last_close'), 0) AS rmse_gain_pct,
       stability, coalesce(stability < 0.5, false) AS stable,
       row_number() OVER (ORDER BY rmse ASC NULLS LAST, model) = 1 AS best_rmse,
       row_number() OVER (ORDER BY r2 DESC NULLS LAST, model) = 1 AS best_r2,
       row_number() OVER (ORDER BY f1_weighted DESC NULLS LAST, model) = 1 AS best_f1
FROM j
"""

PER_SYMBOL_METRICS = f"""
WITH p AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE split = 'test'),
h AS (SELECT *, coalesce(CAST((predicted > lag(predicted) OVER w) = (actual > lag(actual) OVER w) AS INTEGER), 1) AS hit
      FROM p WINDOW w AS (PARTITION BY model, symbol ORDER BY ts)),
g AS (SELECT model, symbol, count(*) AS rows, sqrt(avg(power(predicted - actual, 2))) AS rmse,
             100 * avg(abs(predicted - actual) / nullif(actual, 0)) AS mape, avg(hit) AS direction_accuracy
      FROM h GROUP BY model, symbol HAVING count(*) >= 5)
SELECT *, CASE WHEN mape < 5 THEN 'Excellent' WHEN mape < 10 THEN 'Good' WHEN mape < 20 THEN 'Fair' ELSE 'Poor' END AS grade FROM g
"""

RECENT_METRICS = f"""
WITH p AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE split = 'test'),
d AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM p ORDER BY day DESC LIMIT 10),
r AS (SELECT * FROM p WHERE CAST(ts AS DATE) IN (SELECT day FROM d)),
h AS (SELECT *, CAST((predicted > lag(predicted) OVER w) = (actual > lag(actual) OVER w) AS INTEGER) AS hit
      FROM r WINDOW w AS (PARTITION BY model, symbol ORDER BY ts)),
g AS (SELECT model, symbol, count(*) AS rows, sqrt(avg(power(predicted - actual, 2))) AS rmse,
             arg_min(actual, ts) AS a0, arg_max(actual, ts) AS a1, arg_min(predicted, ts) AS p0, arg_max(predicted, ts) AS p1,
             avg(hit) AS direction_accuracy
      FROM h GROUP BY model, symbol HAVING count(*) >= 3)
SELECT model, symbol, rows, rmse, 100 * (a1 - a0) / nullif(a0, 0) AS actual_change_pct,
       100 * (p1 - p0) / nullif(p0, 0) AS predicted_change_pct,
       abs(100 * (a1 - a0) / nullif(a0, 0) - 100 * (p1 - p0) / nullif(p0, 0)) AS change_gap, direction_accuracy
FROM g
"""

ERROR_DISTRIBUTION = f"""
WITH p AS (SELECT *, abs(predicted - actual) AS e FROM ({BASELINE_PREDICTIONS}) WHERE split = 'test'),
q AS (SELECT model, quantile_cont(e, 0.25) AS p25, quantile_cont(e, 0.5) AS p50, quantile_cont(e, 0.75) AS p75,
             quantile_cont(e, 0.9) AS p90, quantile_cont(e, 0.95) AS p95 FROM p GROUP BY model),
b AS (SELECT p.model, count(*) AS below_median_rows, sqrt(avg(power(predicted - actual, 2))) AS rmse_below_median,
             1 - avg(power(predicted - actual, 2)) / nullif(var_pop(actual), 0) AS r2_below_median
      FROM p JOIN q USING (model) WHERE p.e < q.p50 GROUP BY p.model)
SELECT q.model, p25, p50, p75, p90, p95, coalesce(below_median_rows, 0) AS below_median_rows, rmse_below_median, r2_below_median
FROM q LEFT JOIN b USING (model)
"""

ATTACH_SNAPSHOT_SENTIMENT = f"""
WITH b AS ({CLEAN_BARS}),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY written_at) AS rn FROM sentiment_cache) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS r FROM v) WHERE r = 1)
SELECT b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits,
       coalesce(l.positive_mean, 0.0) AS positive_mean, coalesce(l.negative_mean, 0.0) AS negative_mean,
       coalesce(l.neutral_mean, 1.0) AS neutral_mean, coalesce(l.news_count, 1) AS news_count,
       coalesce(l.news_count_7d_avg, 1.0) AS news_count_7d_avg, coalesce(l.news_count_30d_avg, 1.0) AS news_count_30d_avg
FROM b LEFT JOIN l USING (symbol)
"""

LATEST_QUOTES = r"""
WITH q AS (
  SELECT quote_id, symbol, requested_at, json_extract(payload, '$.success') AS ok,
         trim(json_extract_string(payload, '$.data.ltp')) AS ltp_text
  FROM quote_payloads WHERE json_valid(payload)
), u AS (
  SELECT *, CAST(ltp_text AS DOUBLE) AS ltp FROM q
  WHERE json_type(ok) = 'BOOLEAN' AND CAST(ok AS VARCHAR) = 'true'
    AND regexp_full_match(ltp_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT symbol, arg_max(ltp, (requested_at, quote_id)) AS ltp, max(requested_at) AS quoted_at,
       arg_max(quote_id, (requested_at, quote_id)) AS quote_id
FROM u GROUP BY symbol
"""


DAILY_SIGNAL_BOARD = f"""
WITH f AS ({MOVING_AVERAGE_FORECAST}), w AS (SELECT *, isodow(last_day) - 1 AS wd FROM f)
SELECT symbol, last_day, current_price, predicted_price, price_change, price_change_pct, signal, confidence_score,
       CAST(last_day + INTERVAL (3 + 2 * floor((least(wd, 4) + 3) / 5) - greatest(wd - 4, 0)) DAY AS DATE) AS prediction_date,
       CASE WHEN 2 * abs(confidence_score - 0.5) >= 0.30 THEN 'high' WHEN 2 * abs(confidence_score - 0.5) >= 0.12 THEN 'medium'
            ELSE 'low' END AS confidence,
       format('{{:,.2f}}', current_price) AS current_price_formatted, format('{{:,.2f}}', predicted_price) AS predicted_price_formatted
FROM w
"""

VOLATILITY_FORECAST = f"""
WITH p AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE model IN ('mean_5', 'drift')),
b AS (SELECT symbol, ts, any_value(close) AS close, avg(predicted / close - 1) AS e FROM p GROUP BY symbol, ts HAVING count(*) = 2),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM b) WHERE rn = 1),
v AS ({ROLLING_VOLATILITY}),
j AS (SELECT n.*, CASE WHEN v.volatility_7 IS NULL OR v.volatility_7 <= 0 THEN 0.015 ELSE v.volatility_7 END AS vol
      FROM n LEFT JOIN v USING (symbol, ts)),
m AS (SELECT *, least(greatest(CASE WHEN e > 0 THEN 1.0 ELSE -1.0 END * vol * sqrt(3), -0.12), 0.12) AS mv FROM j)
SELECT symbol, close AS current_price, round(close * (1 + mv), 2) AS predicted_price,
       round(round(close * (1 + mv), 2) - close, 2) AS price_change, round(100 * mv, 2) AS price_change_pct,
       CASE WHEN e > 0 THEN 'BUY' ELSE 'SELL' END AS signal, 0.55::DOUBLE AS confidence_score, 'volatility' AS method
FROM m
"""

VOLATILITY_STRATA_METRICS = f"""
WITH p AS (SELECT * FROM ({BASELINE_PREDICTIONS}) WHERE split = 'test'),
v AS ({ROLLING_VOLATILITY}),
j AS (SELECT p.*, v.volatility_10 AS vol FROM p JOIN v USING (symbol, ts) WHERE v.volatility_10 IS NOT NULL),
q AS (SELECT model, quantile_cont(vol, 0.25) AS q25, quantile_cont(vol, 0.75) AS q75 FROM j GROUP BY model),
s AS (SELECT j.*, CASE WHEN vol > q75 THEN 'high' WHEN vol < q25 THEN 'low' END AS stratum FROM j JOIN q USING (model)),
g AS (SELECT model, stratum, count(*) AS rows, sqrt(avg(power(predicted - actual, 2))) AS rmse,
             1 - avg(power(predicted - actual, 2)) / nullif(var_pop(actual), 0) AS r2
      FROM s WHERE stratum IS NOT NULL GROUP BY model, stratum)
SELECT model, stratum, rows, CASE WHEN rows >= 21 THEN rmse END AS rmse, CASE WHEN rows >= 21 THEN r2 END AS r2 FROM g
"""


APPEND_FORECAST_POINTS = f"""
WITH b AS ({CLEAN_BARS}),
r AS (SELECT symbol, CAST(ts AS DATE) AS day, close AS price, false AS is_forecast,
             row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM b),
f AS ({MOVING_AVERAGE_FORECAST}), w AS (SELECT *, isodow(last_day) - 1 AS wd FROM f)
SELECT symbol, day, price, is_forecast FROM r WHERE rn <= 100
UNION ALL
SELECT symbol, CAST(last_day + INTERVAL (3 + 2 * floor((least(wd, 4) + 3) / 5) - greatest(wd - 4, 0)) DAY AS DATE),
       predicted_price, true FROM w
"""

PARSE_CANDLE_PAYLOADS = r"""
WITH p AS (
  SELECT request_id, symbol, requested_at, payload FROM candle_payloads
  WHERE json_valid(payload) AND json_type(json_extract(payload, '$.status')) = 'BOOLEAN'
    AND CAST(json_extract(payload, '$.status') AS VARCHAR) = 'true'
    AND json_type(json_extract(payload, '$.data')) = 'ARRAY'
), c AS (
  SELECT request_id, symbol, requested_at, unnest(CAST(json_extract(payload, '$.data') AS JSON[])) AS candle FROM p
), e AS (
  SELECT request_id, symbol, requested_at, json_array_length(candle) AS n,
         trim(json_extract_string(candle, '$[0]')) AS t,
         trim(json_extract_string(candle, '$[1]')) AS o, trim(json_extract_string(candle, '$[2]')) AS h,
         trim(json_extract_string(candle, '$[3]')) AS l, trim(json_extract_string(candle, '$[4]')) AS cl,
         trim(json_extract_string(candle, '$[5]')) AS v
  FROM c WHERE json_type(candle) = 'ARRAY'
), num AS (
  SELECT *, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS rx FROM e
)
SELECT request_id, symbol, requested_at,
       CASE WHEN regexp_full_match(t, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2}))?([+-]\d{2}:\d{2})?')
            THEN try_strptime(substr(t, 1, 10) || ' ' || coalesce(nullif(substr(t, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') END AS ts,
       CASE WHEN regexp_full_match(o, rx) THEN CAST(o AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(h, rx) THEN CAST(h AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(l, rx) THEN CAST(l AS DOUBLE) END AS low,
       CASE WHEN regexp_full_match(cl, rx) THEN CAST(cl AS DOUBLE) END AS close,
       CASE WHEN n < 6 THEN 0 WHEN regexp_full_match(v, rx) THEN CAST(trunc(CAST(v AS DOUBLE)) AS BIGINT) END AS volume
FROM num
WHERE ts IS NOT NULL
"""


# Symbols of the clean panel: bar symbols that have at least one post whose time parses.
PANEL_SYMBOLS = rf"""
WITH b AS ({CLEAN_BARS}),
p AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM posts
      WHERE regexp_full_match(datetime, '(\d{{4}})-(\d{{2}})-(\d{{2}})([ T](\d{{2}}):(\d{{2}}):(\d{{2}}))?([+-]\d{{2}}:\d{{2}})?')
        AND try_strptime(substr(datetime, 1, 10) || ' ' || coalesce(nullif(substr(datetime, 12, 8), ''), '00:00:00'),
                         '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT DISTINCT symbol FROM b WHERE symbol IN (SELECT symbol FROM p)
"""

ENCODE_SYMBOL = f"""
WITH v AS (SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) - 1 AS INTEGER) AS code FROM ({PANEL_SYMBOLS}))
SELECT r.request_id, r.symbol, coalesce(v.code, 0) AS symbol_code
FROM forecast_requests r LEFT JOIN v ON upper(r.symbol) = v.symbol
"""

CLASS_BALANCE = f"""
WITH b AS ({CLEAN_BARS}),
k AS (SELECT b.* FROM b WHERE symbol IN (SELECT symbol FROM ({PANEL_SYMBOLS}))),
f AS (SELECT symbol, close, lead(close, 3) OVER (PARTITION BY symbol ORDER BY ts) AS fc FROM k),
l AS (SELECT symbol, CAST(fc > close AS INTEGER) AS direction FROM f WHERE close IS NOT NULL AND close <> 0 AND fc IS NOT NULL),
t AS (SELECT * FROM l WHERE symbol IN (SELECT symbol FROM l GROUP BY symbol HAVING count(*) >= 50))
SELECT count(*) AS rows, avg(direction) AS up_share, 1 - avg(direction) AS down_share,
       greatest(avg(direction), 1 - avg(direction)) AS majority_baseline
FROM t
"""

QUERIES = {
    "load_bars": LOAD_BARS,
    "latest_bars_per_symbol": LATEST_BARS_PER_SYMBOL,
    "list_symbols": LIST_SYMBOLS,
    "next_trading_day": NEXT_TRADING_DAY,
    "forward_targets": FORWARD_TARGETS,
    "moving_average_forecast": MOVING_AVERAGE_FORECAST,
    "period_returns": PERIOD_RETURNS,
    "moving_averages": MOVING_AVERAGES,
    "average_true_range": AVERAGE_TRUE_RANGE,
    "rolling_volatility": ROLLING_VOLATILITY,
    "stochastic_oscillator": STOCHASTIC_OSCILLATOR,
    "williams_r": WILLIAMS_R,
    "support_resistance": SUPPORT_RESISTANCE,
    "change_point_scores": CHANGE_POINT_SCORES,
    "range_position_52w": RANGE_POSITION_52W,
    "calendar_features": CALENDAR_FEATURES,
    "drift_forecast": DRIFT_FORECAST,
    "chart_history_window": CHART_HISTORY_WINDOW,
    "dataset_profile": DATASET_PROFILE,
    "attach_snapshot_sentiment": ATTACH_SNAPSHOT_SENTIMENT,
    "latest_quotes": LATEST_QUOTES,
    "daily_signal_board": DAILY_SIGNAL_BOARD,
    "volatility_forecast": VOLATILITY_FORECAST,
    "append_forecast_points": APPEND_FORECAST_POINTS,
    "parse_candle_payloads": PARSE_CANDLE_PAYLOADS,
    "encode_symbol": ENCODE_SYMBOL,
    "class_balance": CLASS_BALANCE,
}

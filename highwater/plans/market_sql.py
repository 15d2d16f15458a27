"""The feed checks and the saving studies restated as DuckDB SQL over the feed tables, row by row."""

from __future__ import annotations

from highwater.plans.restated_sql import PANEL_WITH

MISSING_CLOSES_REPORT_SQL = (
    PANEL_WITH
    + """,
kept AS (SELECT instrument_id, exchange_code, trade_date FROM series JOIN attrs USING (instrument_id)),
spans AS (SELECT instrument_id, exchange_code, min(trade_date) AS a, max(trade_date) AS b FROM kept GROUP BY ALL),
dates AS (SELECT exchange_code, trade_date, count(*) AS n FROM kept GROUP BY ALL),
calendar AS (
  SELECT d.exchange_code, d.trade_date, row_number() OVER (PARTITION BY d.exchange_code ORDER BY d.trade_date) AS place
  FROM dates d JOIN spans s ON s.exchange_code = d.exchange_code AND d.trade_date BETWEEN s.a AND s.b
  GROUP BY d.exchange_code, d.trade_date, d.n HAVING 2 * d.n >= count(*)
),
missed AS (
  SELECT s.instrument_id, s.exchange_code, c.trade_date, c.place - row_number() OVER (PARTITION BY s.instrument_id ORDER BY c.place) AS run
  FROM spans s JOIN calendar c ON c.exchange_code = s.exchange_code AND c.trade_date BETWEEN s.a AND s.b
  ANTI JOIN kept k ON k.instrument_id = s.instrument_id AND k.trade_date = c.trade_date
)
SELECT instrument_id, exchange_code, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS missing_days
FROM missed GROUP BY instrument_id, exchange_code, run"""
)

PRICE_SPIKE_REPORT_SQL = (
    PANEL_WITH
    + """,
priced AS (
  SELECT *, lag(close_price) OVER w AS previous_close, lead(close_price) OVER w AS next_close
  FROM flags WHERE close_price IS NOT NULL WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
),
spikes AS (SELECT * FROM priced WHERE close_price * 4 > previous_close * 5 AND close_price * 4 > next_close * 5),
without AS (
  SELECT s.instrument_id, s.trade_date AS spike, f.trade_date, f.close_price, f.flag,
         max(f.close_price) OVER (PARTITION BY s.instrument_id, s.trade_date ORDER BY f.trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM spikes s JOIN flags f ON f.instrument_id = s.instrument_id AND f.trade_date <> s.trade_date
),
hidden AS (
  SELECT instrument_id, spike, count(*) AS n FROM without WHERE trade_date > spike AND flag = 'n' AND close_price > high GROUP BY ALL
),
overtaken AS (
  SELECT s.instrument_id, s.trade_date AS spike, min(f.trade_date) AS day
  FROM spikes s JOIN flags f ON f.instrument_id = s.instrument_id AND f.trade_date > s.trade_date AND f.close_price > s.close_price GROUP BY ALL
)
SELECT s.instrument_id, s.trade_date, s.close_price, s.previous_close, s.next_close, s.flag AS is_new_high_yn,
       coalesce(h.n, 0) AS hidden_highs, o.day AS overtaken_date
FROM spikes s LEFT JOIN hidden h ON h.instrument_id = s.instrument_id AND h.spike = s.trade_date
LEFT JOIN overtaken o ON o.instrument_id = s.instrument_id AND o.spike = s.trade_date"""
)

MONTHLY_SAVER_REPORT_SQL = (
    PANEL_WITH
    + """,
days AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, date_trunc('month', trade_date) ORDER BY trade_date) = 1 AS pays
  FROM flags WHERE trade_date >= DATE '1998-01-01'
),
ruled AS (
  SELECT instrument_id, trade_date, close_price, pays, rule,
         close_price IS NOT NULL AND CASE rule WHEN 'any_day' THEN true WHEN 'new_high' THEN flag = 'y'
           ELSE close_price * 100 <= high * (100 - CAST(split_part(rule, '_', 2) AS INTEGER)) END AS buys
  FROM days CROSS JOIN (VALUES ('any_day'), ('new_high'), ('pullback_5'), ('pullback_10'), ('pullback_20')) r(rule)
),
payments AS (
  SELECT instrument_id, rule, pays,
         min(CASE WHEN buys THEN {'day': trade_date, 'close': close_price} END) OVER (PARTITION BY instrument_id, rule ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bought
  FROM ruled
),
closes AS (SELECT instrument_id, arg_max(close_price, trade_date) FILTER (WHERE close_price IS NOT NULL) AS last_close FROM days GROUP BY ALL),
savers AS (
  SELECT instrument_id, rule, 100 * count(*) AS paid_in, 100 * count(*) FILTER (WHERE bought IS NULL) AS idle_cash,
         sum(CASE WHEN bought IS NULL THEN 100.0::DOUBLE ELSE 100.0::DOUBLE / bought.close * last_close END) AS end_value
  FROM payments JOIN closes USING (instrument_id) WHERE pays AND last_close IS NOT NULL GROUP BY ALL
)
SELECT exchange_code, s.rule, count(*) AS savers, CAST(sum(s.paid_in) AS BIGINT) AS paid_in, CAST(sum(s.idle_cash) AS BIGINT) AS idle_cash,
       sum(s.end_value) AS end_value, count(*) FILTER (WHERE s.end_value > a.end_value + 0.01) AS beat_any_day
FROM savers s JOIN savers a ON a.instrument_id = s.instrument_id AND a.rule = 'any_day' JOIN attrs t ON t.instrument_id = s.instrument_id
GROUP BY exchange_code, s.rule"""
)

MARKET_INDEX_HIGH_REPORT_SQL = (
    PANEL_WITH
    + """,
shares AS (
  SELECT exchange_code, trade_date, ln(close_price::DOUBLE / lag(close_price) OVER (PARTITION BY instrument_id ORDER BY trade_date)) AS change
  FROM series JOIN attrs USING (instrument_id) JOIN instruments i USING (instrument_id) WHERE i.kind = 'equity' AND close_price IS NOT NULL
),
moves AS (SELECT exchange_code, trade_date, coalesce(avg(change), 0) AS change FROM shares GROUP BY ALL),
levels AS (SELECT exchange_code, trade_date, 100 * exp(sum(change) OVER (PARTITION BY exchange_code ORDER BY trade_date)) AS level FROM moves),
marked AS (
  SELECT *, coalesce(level > (1 + 1e-9) * max(level) OVER (PARTITION BY exchange_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS high,
         max(trade_date) OVER (PARTITION BY exchange_code) AS last_date
  FROM levels
),
aims AS (SELECT m.*, h.n, CAST(m.trade_date + to_years(h.n) AS DATE) AS target FROM marked m CROSS JOIN (VALUES (1), (3), (5)) h(n) WHERE m.trade_date >= DATE '1998-01-01'),
earned AS (
  SELECT a.exchange_code, a.trade_date, a.high, a.n,
         CASE WHEN a.trade_date <= CAST(a.last_date - to_years(a.n) AS DATE) AND x.trade_date >= a.target - 10 THEN x.level / a.level - 1 END AS r
  FROM aims a ASOF LEFT JOIN levels x ON x.exchange_code = a.exchange_code AND a.target >= x.trade_date
)
SELECT exchange_code, segment, count(*) FILTER (WHERE fits AND n = 1) AS entries, avg(r) FILTER (WHERE fits AND n = 1) AS yr1_gain_perc,
       avg(r) FILTER (WHERE fits AND n = 3) AS yr3_gain_perc, avg(r) FILTER (WHERE fits AND n = 5) AS yr5_gain_perc
FROM (SELECT *, segment = 'all_trades' OR high AS fits FROM earned CROSS JOIN (VALUES ('all_trades'), ('new_high_trades')) s(segment))
GROUP BY exchange_code, segment"""
)

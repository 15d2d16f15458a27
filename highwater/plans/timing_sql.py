"""The timing studies restated as DuckDB SQL over the feed tables, by pairwise joins and plain row searches."""

from __future__ import annotations

from highwater.plans.restated_sql import INDEX_WITH, PANEL_WITH, _return_sql, mean_sql

_LONG_RETURNS = """
long_returns AS (
  SELECT instrument_id, exchange_code, trade_date, is_new_high_yn = 'y' AS high, h.n AS horizon,
         CASE h.n WHEN 1 THEN yr1_gain_percent WHEN 3 THEN yr3_gain_percent ELSE yr5_gain_percent END AS r
  FROM frx CROSS JOIN (VALUES (1), (3), (5)) h(n)
)"""

PULLBACK_WAIT_REPORT_SQL = (
    PANEL_WITH
    + f""",
entries AS (
  SELECT l.instrument_id, l.trade_date, l.horizon, l.exit_date, l.exit_price, l.ret, p.percent
  FROM long l CROSS JOIN (VALUES (5), (10), (20)) p(percent)
  WHERE l.flag = 'y' AND l.ret IS NOT NULL AND l.trade_date >= DATE '1998-01-01'
),
bought AS (
  SELECT e.*, arg_min(f.close_price, f.trade_date) AS bought
  FROM entries e LEFT JOIN flags f
    ON f.instrument_id = e.instrument_id AND f.trade_date > e.trade_date AND f.trade_date < e.exit_date
   AND f.close_price * 100 <= (100 - e.percent) * f.high
  GROUP BY ALL
),
waited AS (SELECT *, CASE WHEN bought IS NULL THEN 0 ELSE {_return_sql("bought", "exit_price")} END AS wait FROM bought)
SELECT exchange_code, horizon, percent AS pullback_percent, count(*) AS entries, count(bought) AS pulled_back,
       count(*) FILTER (WHERE wait > ret) AS wait_won, {mean_sql("ret")} AS buy_now_mean, {mean_sql("wait")} AS wait_mean
FROM waited JOIN attrs USING (instrument_id) GROUP BY ALL"""
)

NEW_HIGH_GAP_TEST_SQL = (
    PANEL_WITH
    + ","
    + _LONG_RETURNS
    + """,
units AS (SELECT *, CAST(r * 10000 AS HUGEINT) AS u FROM long_returns WHERE r IS NOT NULL),
totals AS (
  SELECT exchange_code, horizon, CAST(count(*) FILTER (WHERE high) AS HUGEINT) AS a, CAST(count(*) FILTER (WHERE NOT high) AS HUGEINT) AS b,
         CAST(sum(u) FILTER (WHERE high) AS HUGEINT) AS sa, CAST(sum(u) FILTER (WHERE NOT high) AS HUGEINT) AS sb
  FROM units GROUP BY ALL HAVING a > 0 AND b > 0
),
daily AS (
  SELECT exchange_code, horizon, trade_date,
         sum(CASE WHEN high THEN (u - CAST(sa AS DOUBLE) / a) / a ELSE (CAST(sb AS DOUBLE) / b - u) / b END) / 10000 AS z
  FROM units JOIN totals USING (exchange_code, horizon) GROUP BY ALL
),
spread AS (
  SELECT exchange_code, horizon, sum((1 - abs(s.trade_date - t.trade_date) / (365.0 * horizon)) * s.z * t.z) AS v
  FROM daily s JOIN daily t USING (exchange_code, horizon) WHERE abs(s.trade_date - t.trade_date) < 365 * horizon GROUP BY ALL
)
SELECT exchange_code, horizon, CAST(a AS BIGINT) AS new_highs, CAST(b AS BIGINT) AS other_days,
       CAST(CAST(sign(sa * b - sb * a) * ((20000 * abs(sa * b - sb * a) + a * b) // (2 * a * b)) AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS gap,
       CASE WHEN v < 1e-18 THEN 0 ELSE sqrt(v) END AS std_error
FROM totals JOIN spread USING (exchange_code, horizon)"""
)

POINT_IN_TIME_HIGH_REPORT_SQL = (
    PANEL_WITH
    + f""",
states AS (
  SELECT *, lead(evening) OVER (PARTITION BY instrument_id, trade_date ORDER BY evening) AS until
  FROM (SELECT instrument_id, trade_date, close_price, CAST(received_at AS DATE) AS evening,
               row_number() OVER (PARTITION BY instrument_id, trade_date, CAST(received_at AS DATE)
                                  ORDER BY received_at DESC, close_price DESC NULLS LAST) AS pick
        FROM daily_closes WHERE trade_date IS NOT NULL)
  WHERE pick = 1
),
seen AS (
  SELECT instrument_id, trade_date, close_price FROM states
  WHERE evening <= trade_date AND (until IS NULL OR until > trade_date) AND (close_price IS NULL OR close_price > 0)
),
known AS (
  SELECT s.instrument_id, s.trade_date, s.close_price <= max(o.close_price) OR (s.close_price IS NULL AND count(o.close_price) > 0) AS tied
  FROM seen s LEFT JOIN states o
    ON o.instrument_id = s.instrument_id AND o.trade_date < s.trade_date AND o.evening <= s.trade_date
   AND (o.until IS NULL OR o.until > s.trade_date) AND o.close_price > 0
  GROUP BY s.instrument_id, s.trade_date, s.close_price
),
entries AS (SELECT f.*, k.instrument_id IS NOT NULL AND NOT coalesce(k.tied, false) AS known FROM frx f LEFT JOIN known k USING (instrument_id, trade_date))
SELECT exchange_code, count(*) FILTER (WHERE is_new_high_yn = 'y') AS final_highs, count(*) FILTER (WHERE known) AS known_highs,
       count(*) FILTER (WHERE known AND is_new_high_yn = 'y') AS confirmed_highs,
       {", ".join(f"{mean_sql(f'(CASE WHEN known THEN yr{n}_gain_percent END)')} AS yr{n}_gain_perc" for n in (1, 3, 5))}
FROM entries GROUP BY exchange_code"""
)

DELISTING_BIAS_REPORT_SQL = (
    PANEL_WITH
    + f""",
latest AS (SELECT max(trade_date) AS latest FROM series),
closes AS (SELECT instrument_id, arg_max(close_price, trade_date) FILTER (WHERE close_price IS NOT NULL) AS last_close FROM series GROUP BY ALL),
ended AS (
  SELECT a.exchange_code, l.flag, l.horizon, l.ret,
         CASE WHEN l.censored AND l.trade_date <= CAST(latest - to_years(l.horizon) AS DATE) AND i.delisted_on <= latest
              THEN {_return_sql("l.close_price", "c.last_close")} END AS closing
  FROM long l JOIN attrs a USING (instrument_id) JOIN instruments i USING (instrument_id) JOIN closes c USING (instrument_id), latest
  WHERE l.trade_date >= DATE '1998-01-01'
)
SELECT exchange_code, segment, horizon, count(ret) FILTER (WHERE fits) AS returns, count(closing) FILTER (WHERE fits) AS delisted_returns,
       {mean_sql("(CASE WHEN fits THEN ret END)")} AS gain_perc,
       {mean_sql("(CASE WHEN fits THEN coalesce(ret, closing) END)")} AS gain_perc_with_delisted
FROM (SELECT *, segment = 'all_trades' OR flag = 'y' AS fits FROM ended CROSS JOIN (VALUES ('all_trades'), ('new_high_trades')) s(segment))
GROUP BY exchange_code, segment, horizon"""
)

DRAWDOWN_RECOVERY_DAYS_SQL = (
    INDEX_WITH
    + """,
below AS (
  SELECT e.index_id, e.trade_date, e.close_price, e.flag, e.rn, min(b.rn) AS below_rn
  FROM flags e LEFT JOIN flags b ON b.index_id = e.index_id AND b.rn > e.rn AND b.close_price < e.close_price
  WHERE e.trade_date >= DATE '1998-01-01' GROUP BY ALL
),
regained AS (
  SELECT e.index_id, e.trade_date, e.close_price, e.flag, e.rn, e.below_rn, min(b.rn) AS regained_rn
  FROM below e LEFT JOIN flags b ON b.index_id = e.index_id AND b.rn > e.below_rn AND b.close_price >= e.close_price GROUP BY ALL
)
SELECT e.index_id, e.trade_date, e.close_price, e.flag AS is_new_high_yn, b.trade_date AS first_below_date, r.trade_date AS regained_date,
       regained_rn - e.rn AS recovery_days, regained_rn - below_rn AS underwater_days
FROM regained e LEFT JOIN flags b ON b.index_id = e.index_id AND b.rn = e.below_rn
LEFT JOIN flags r ON r.index_id = e.index_id AND r.rn = e.regained_rn"""
)

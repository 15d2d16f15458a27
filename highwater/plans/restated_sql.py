"""The jobs' results restated as DuckDB SQL over the feed tables.

Each constant is a standalone DuckDB query over views named after the feed
tables (``index_levels``, ``daily_closes``, ``instruments``, ``exchanges``,
``quote_lines``). They compute the same results by independent means: DuckDB's
``ASOF JOIN`` instead of the sweep, plain row-level windows instead of the
histogram ranks, and integer arithmetic for the decimal rounding (DuckDB
divides decimals in floating point). The test suite compares every Spark job
with its restatement.
"""

from __future__ import annotations

HORIZONS = (1, 3, 5)


def _series_cte(source: str, key: str, carry: str = "") -> str:
    """Latest revision per key and day; NULL dates dropped."""
    carry_col = f", {carry}" if carry else ""
    return f"""
series_all AS (
  SELECT {key}{carry_col}, trade_date, close_price, received_at, revisions
  FROM (SELECT *,
               row_number() OVER (PARTITION BY {key}, trade_date
                                  ORDER BY received_at DESC, close_price DESC NULLS LAST) AS pick,
               count(*) OVER (PARTITION BY {key}, trade_date) AS revisions
        FROM {source} WHERE trade_date IS NOT NULL)
  WHERE pick = 1
)"""


def _return_sql(entry: str, exit_: str) -> str:
    """Exact 4-place return, half away from zero, from prices in cents."""
    g = f"(CAST(({exit_} - {entry}) * 100 AS BIGINT))"
    b = f"(CAST({entry} * 100 AS BIGINT))"
    return (
        f"CAST(CAST(sign({g}) * ((20000 * abs({g}) + {b}) // (2 * {b})) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4))"
    )


def mean_sql(value: str) -> str:
    """Exact 8-place mean, half away from zero, of a 4-place decimal expression."""
    s = f"sum(CAST({value} * 10000 AS BIGINT))"
    n = f"count({value})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({s}) * ((20000 * abs({s}) + {n}) // (2 * {n})) "
        f"AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) END"
    )


def _forward_ctes(key: str, horizons=HORIZONS, tolerance: int = 10, start: str | None = "1998-01-01") -> str:
    """CTEs ``flagged`` (series rows with flags), ``long`` (entry x horizon) and ``fr`` (wide, from start)."""
    values = ", ".join(f"({n})" for n in horizons)
    start_filter = f"WHERE trade_date >= DATE '{start}'" if start else ""
    wide = []
    for n in horizons:
        wide += [
            f"max(CASE WHEN horizon = {n} THEN target_date END) AS trade_dt_plus_{n}yr",
        ]
    ordinals = [f"max(CASE WHEN horizon = {n} THEN exit_row_number END) AS yr{n}_row_number" for n in horizons]
    values_cols = []
    for n in horizons:
        values_cols += [
            f"max(CASE WHEN horizon = {n} THEN exit_price END) AS yr{n}_close_price",
            f"max(CASE WHEN horizon = {n} THEN gain END) AS yr{n}_gain_dollars",
            f"max(CASE WHEN horizon = {n} THEN ret END) AS yr{n}_gain_percent",
        ]
    return f""",
flagged AS (
  SELECT {key}, trade_date, close_price,
         max(close_price) OVER (PARTITION BY {key} ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high,
         max(close_price) OVER (PARTITION BY {key} ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_high,
         CAST(row_number() OVER (PARTITION BY {key} ORDER BY trade_date) AS BIGINT) AS rn,
         max(trade_date) OVER (PARTITION BY {key}) AS last_date
  FROM series
),
flags AS (
  SELECT *, CASE WHEN high = prev_high THEN 'n' ELSE 'y' END AS flag FROM flagged
),
targets AS (
  SELECT f.*, h.n AS horizon, CAST(f.trade_date + to_years(h.n) AS DATE) AS target_date,
         f.trade_date > CAST(f.last_date - to_years(h.n) AS DATE) AS censored
  FROM flags f CROSS JOIN (VALUES {values}) h(n)
),
matched AS (
  SELECT t.*, p.trade_date AS p_date, p.rn AS p_rn, p.close_price AS p_close
  FROM targets t ASOF LEFT JOIN flags p ON t.{key} = p.{key} AND t.target_date >= p.trade_date
),
long_raw AS (
  SELECT *,
         CASE WHEN p_date >= CAST(target_date - INTERVAL {tolerance} DAY AS DATE) THEN p_date END AS exit_date,
         CASE WHEN p_date >= CAST(target_date - INTERVAL {tolerance} DAY AS DATE) THEN p_rn END AS exit_row_number,
         CASE WHEN p_date >= CAST(target_date - INTERVAL {tolerance} DAY AS DATE) THEN p_close END AS raw_exit_price
  FROM matched
),
long AS (
  SELECT *,
         CAST(raw_exit_price - close_price AS DECIMAL(9,2)) AS raw_gain,
         {_return_sql("close_price", "raw_exit_price")} AS raw_ret,
         CASE WHEN NOT censored THEN raw_exit_price END AS exit_price,
         CASE WHEN NOT censored THEN CAST(raw_exit_price - close_price AS DECIMAL(9,2)) END AS gain,
         CASE WHEN NOT censored THEN {_return_sql("close_price", "raw_exit_price")} END AS ret
  FROM long_raw
),
fr AS (
  SELECT {key}, trade_date, close_price, high AS max_close_price_to_date,
         prev_high AS prev_day_max_close_price_to_date, flag AS is_new_high_yn,
         {", ".join(wide)}, rn AS row_number, {", ".join(ordinals)}, {", ".join(values_cols)}
  FROM long {start_filter}
  GROUP BY {key}, trade_date, close_price, high, prev_high, flag, rn
)"""


def _index_with(horizons=HORIZONS, tolerance: int = 10, start: str | None = "1998-01-01") -> str:
    return (
        "WITH "
        + _series_cte("index_levels", "index_id", "index_code")
        + ",\nseries AS (SELECT index_id, trade_date, close_price FROM series_all)"
        + _forward_ctes("index_id", horizons, tolerance, start)
    )


INDEX_WITH = _index_with()
ALL_DATES_WITH = _index_with(start=None)


def _median_sql(group: str, value_rows: str, nulls: str) -> str:
    """Rank median per ``group`` over rows (group..., value) from ``value_rows``."""
    k = "least((n + 1) // 2, m)" if nulls == "count" else "(m + 1) // 2"
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY value ASC NULLS LAST) AS pos,
         count(*) OVER (PARTITION BY {group}) AS n, count(value) OVER (PARTITION BY {group}) AS m
  FROM ({value_rows})
),
medians AS (
  SELECT {group}, max(CASE WHEN m > 0 AND pos = {k} THEN value END) AS median
  FROM ranked GROUP BY {group}
)"""


def _segment_rows(key: str, horizons=HORIZONS, source: str = "fr") -> str:
    parts = []
    for n in horizons:
        parts.append(f"SELECT {key}, 'all_trade' AS segment, {n} AS horizon, yr{n}_gain_percent AS value FROM {source}")
        parts.append(
            f"SELECT {key}, 'new_high_trades' AS segment, {n} AS horizon, yr{n}_gain_percent AS value "
            f"FROM {source} WHERE is_new_high_yn = 'y'"
        )
    return " UNION ALL ".join(parts)


def _median_report(with_: str, key: str, nulls: str, source: str = "fr") -> str:
    cols = ", ".join(f"max(CASE WHEN horizon = {n} THEN median END) AS yr{n}_median_gain" for n in HORIZONS)
    return (
        with_
        + ","
        + _median_sql(f"{key}, segment, horizon", _segment_rows(key, HORIZONS, source), nulls)
        + f"\nSELECT {key}, segment, {cols} FROM medians GROUP BY {key}, segment"
    )


def _mean_report(with_: str, key: str, source: str = "fr") -> str:
    all_ = ", ".join(f"{mean_sql(f'yr{n}_gain_percent')} AS yr{n}_gain_perc" for n in HORIZONS)
    new = ", ".join(
        f"{mean_sql(f'CASE WHEN is_new_high_yn = ' + chr(39) + 'y' + chr(39) + f' THEN yr{n}_gain_percent END')} "
        f"AS yr{n}_gain_perc"
        for n in HORIZONS
    )
    return (
        with_
        + f"\nSELECT {key}, 'all_trades' AS segment, {all_} FROM {source} GROUP BY {key}"
        + f"\nUNION ALL SELECT {key}, 'new_high_trades' AS segment, {new} FROM {source} GROUP BY {key}"
    )


def _yearly_report(with_: str, key: str, source: str = "fr") -> str:
    cols = []
    for n in HORIZONS:
        cols.append(f"{mean_sql(f'yr{n}_gain_percent')} AS all_trades_yr{n}_gain_perc")
        cols.append(
            f"{mean_sql(f'CASE WHEN is_new_high_yn = ' + chr(39) + 'y' + chr(39) + f' THEN yr{n}_gain_percent END')} "
            f"AS new_high_trades_yr{n}_gain_perc"
        )
    return (
        with_
        + f"\nSELECT {key}, CAST(year(trade_date) AS INTEGER) AS trade_year, {', '.join(cols)} "
        + f"FROM {source} GROUP BY {key}, year(trade_date)"
    )


INDEX_FORWARD_RETURNS_SQL = INDEX_WITH + "\nSELECT * FROM fr"

INDEX_SEGMENT_MEAN_REPORT_SQL = _mean_report(INDEX_WITH, "index_id")

INDEX_YEARLY_REPORT_SQL = _yearly_report(INDEX_WITH, "index_id")

INDEX_MEAN_RETURNS_SQL = (
    INDEX_WITH
    + "\nSELECT index_id, "
    + ", ".join(f"{mean_sql(f'yr{n}_gain_percent')} AS yr{n}_gain_perc" for n in HORIZONS)
    + " FROM fr GROUP BY index_id"
)

INDEX_YEARLY_MEAN_RETURNS_SQL = (
    INDEX_WITH
    + "\nSELECT index_id, CAST(year(trade_date) AS INTEGER) AS trade_year, "
    + ", ".join(f"{mean_sql(f'yr{n}_gain_percent')} AS yr{n}_gain_perc" for n in HORIZONS)
    + " FROM fr GROUP BY index_id, year(trade_date)"
)

INDEX_CONDITIONAL_MEAN_RETURNS_SQL = (
    INDEX_WITH
    + "\nSELECT index_id, CAST(year(trade_date) AS INTEGER) AS trade_year, "
    + ", ".join(
        f"{mean_sql(f'CASE WHEN is_new_high_yn = ' + chr(39) + 'y' + chr(39) + f' THEN yr{n}_gain_percent END')} "
        f"AS new_high_trades_yr{n}_gain_perc"
        for n in HORIZONS
    )
    + " FROM fr GROUP BY index_id, year(trade_date)"
)

INDEX_SEGMENT_MEDIAN_REPORT_SQL = _median_report(INDEX_WITH, "index_id", "count")

INDEX_SEGMENT_MEDIAN_REPORT_NONNULL_SQL = _median_report(INDEX_WITH, "index_id", "drop")

INDEX_RANK_MEDIAN_SQL = (
    INDEX_WITH
    + ","
    + _median_sql(
        "index_id, horizon",
        " UNION ALL ".join(f"SELECT index_id, {n} AS horizon, yr{n}_gain_percent AS value FROM fr" for n in HORIZONS),
        "count",
    )
    + "\nSELECT index_id, horizon, median AS median_gain FROM medians"
)

INDEX_RETURN_PERCENT_RANK_SQL = (
    INDEX_WITH
    + "\nSELECT index_id, trade_date, "
    + ", ".join(
        f"percent_rank() OVER (PARTITION BY index_id ORDER BY yr{n}_gain_percent ASC NULLS LAST) AS yr{n}_percentile"
        for n in HORIZONS
    )
    + " FROM fr"
)

INDEX_RANK_FILTER_SQL = (
    INDEX_WITH
    + "\nSELECT index_id, trade_date, yr1_gain_percent, yr1_percentile FROM ("
    + "SELECT index_id, trade_date, yr1_gain_percent, percent_rank() OVER (PARTITION BY index_id "
    + "ORDER BY yr1_gain_percent ASC NULLS LAST) AS yr1_percentile FROM fr) WHERE yr1_percentile <= 0.5"
)

INDEX_LONG_HORIZON_RETURNS_SQL = (
    INDEX_WITH
    + "\nSELECT index_id, trade_date, horizon, flag AS is_new_high_yn, target_date, exit_date, exit_price, gain, "
    + "ret AS return, censored FROM long WHERE trade_date >= DATE '1998-01-01'"
)

INDEX_CUSTOM_HORIZON_RETURNS_SQL = (
    _index_with(horizons=(2, 10), tolerance=5, start=None)
    + "\nSELECT index_id, trade_date, horizon, flag AS is_new_high_yn, target_date, exit_date, exit_price, gain, "
    + "ret AS return, censored FROM long"
)

INDEX_ASOF_JOIN_SQL = (
    ALL_DATES_WITH + "\nSELECT index_id, trade_date, horizon, exit_date, exit_row_number, raw_exit_price AS exit_price FROM long"
)

INDEX_ABSOLUTE_GAIN_SQL = ALL_DATES_WITH + "\nSELECT index_id, trade_date, horizon, raw_gain AS gain FROM long"

INDEX_RELATIVE_RETURN_SQL = ALL_DATES_WITH + "\nSELECT index_id, trade_date, horizon, raw_ret AS return FROM long"

INDEX_CENSOR_HORIZONS_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, trade_date, horizon, CAST(last_date - to_years(horizon) AS DATE) AS cutoff, censored, "
    + "CASE WHEN NOT censored THEN raw_ret END AS return FROM long"
)

INDEX_EXIT_PRICE_LOOKUP_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, trade_date, "
    + ", ".join(f"max(CASE WHEN horizon = {n} THEN raw_exit_price END) AS yr{n}_close_price" for n in HORIZONS)
    + " FROM long GROUP BY index_id, trade_date"
)

INDEX_RUNNING_HIGH_SQL = ALL_DATES_WITH + "\nSELECT index_id, trade_date, close_price, high AS max_close_price_to_date FROM flags"

INDEX_PREVIOUS_HIGH_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, trade_date, high AS max_close_price_to_date, prev_high AS prev_day_max_close_price_to_date "
    + "FROM flags"
)

INDEX_NEW_HIGH_FLAG_SQL = ALL_DATES_WITH + "\nSELECT index_id, trade_date, flag AS is_new_high_yn FROM flags"

INDEX_TRADE_ORDINAL_SQL = ALL_DATES_WITH + "\nSELECT index_id, trade_date, rn AS row_number FROM flags"

INDEX_ENTRY_DATE_FILTER_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, trade_date, close_price, flag AS is_new_high_yn FROM flags WHERE trade_date >= DATE '1998-01-01'"
)

INDEX_HORIZON_DATES_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, trade_date, "
    + ", ".join(f"CAST(trade_date + to_years({n}) AS DATE) AS trade_dt_plus_{n}yr" for n in HORIZONS)
    + " FROM flags"
)

INDEX_LOOKBACK_START_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, trade_date, horizon, target_date, CAST(target_date - INTERVAL 10 DAY AS DATE) AS window_start "
    + "FROM targets"
)

INDEX_HORIZON_CUTOFFS_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, "
    + ", ".join(f"CAST(max(trade_date) - to_years({n}) AS DATE) AS max_trade_dt_{n}yr_out" for n in HORIZONS)
    + " FROM flags GROUP BY index_id"
)

INDEX_ATTACH_CUTOFFS_SQL = (
    ALL_DATES_WITH
    + "\nSELECT index_id, trade_date, "
    + ", ".join(f"CAST(last_date - to_years({n}) AS DATE) AS max_trade_dt_{n}yr_out" for n in HORIZONS)
    + " FROM flags"
)

INDEX_BAND_JOIN_SQL = (
    ALL_DATES_WITH
    + "\nSELECT e.index_id, e.trade_date, c.trade_date AS candidate_date, c.rn AS candidate_row_number "
    + "FROM flags e LEFT JOIN flags c ON c.index_id = e.index_id "
    + "AND c.trade_date BETWEEN CAST(e.trade_date + to_years(1) - INTERVAL 10 DAY AS DATE) "
    + "AND CAST(e.trade_date + to_years(1) AS DATE)"
)

INDEX_LATEST_CANDIDATE_SQL = (
    ALL_DATES_WITH
    + "\nSELECT e.index_id, e.trade_date, max(c.rn) AS yr1_row_number "
    + "FROM flags e LEFT JOIN flags c ON c.index_id = e.index_id "
    + "AND c.trade_date BETWEEN CAST(e.trade_date + to_years(1) - INTERVAL 10 DAY AS DATE) "
    + "AND CAST(e.trade_date + to_years(1) AS DATE) GROUP BY e.index_id, e.trade_date"
)

INDEX_ENTRY_YEAR_SQL = INDEX_WITH + "\nSELECT index_id, trade_date, CAST(year(trade_date) AS INTEGER) AS trade_year FROM fr"

_RETURNS = ", ".join(f"yr{n}_gain_percent" for n in HORIZONS)

INDEX_LABEL_SEGMENT_SQL = INDEX_WITH + f"\nSELECT 'all_trades' AS segment, index_id, trade_date, {_RETURNS} FROM fr"

INDEX_NEW_HIGH_FILTER_SQL = (
    INDEX_WITH + f"\nSELECT index_id, trade_date, close_price, {_RETURNS} FROM fr WHERE is_new_high_yn = 'y'"
)

INDEX_SEGMENT_UNION_SQL = (
    INDEX_WITH
    + f"\nSELECT 'all_trades' AS segment, index_id, trade_date, {_RETURNS} FROM fr"
    + f"\nUNION ALL SELECT 'new_high_trades' AS segment, index_id, trade_date, {_RETURNS} FROM fr "
    + "WHERE is_new_high_yn = 'y'"
)

INDEX_LOAD_SQL = (
    "WITH "
    + _series_cte("index_levels", "index_id", "index_code")
    + "\nSELECT index_id, index_code, trade_date, close_price FROM series_all"
)


# Vendor feed of instrument closes

DAILY_CLOSES_LOAD_SQL = (
    "WITH "
    + _series_cte("daily_closes", "instrument_id")
    + "\nSELECT instrument_id, trade_date, close_price, received_at, revisions FROM series_all "
    + "WHERE close_price IS NULL OR close_price > 0"
)

PANEL_WITH = (
    "WITH "
    + _series_cte("daily_closes", "instrument_id")
    + ",\nseries AS (SELECT instrument_id, trade_date, close_price FROM series_all "
    + "WHERE close_price IS NULL OR close_price > 0)"
    + _forward_ctes("instrument_id")
    + """,
attrs AS (
  SELECT i.instrument_id, e.exchange_code, i.kind, nullif(lower(trim(i.sector, ' ')), '') AS sector
  FROM instruments i JOIN exchanges e ON i.exchange_id = e.exchange_id
),
frx AS (SELECT fr.*, a.exchange_code, a.kind, a.sector FROM fr JOIN attrs a USING (instrument_id))"""
)

FORWARD_RETURNS_PANEL_SQL = PANEL_WITH + "\nSELECT * EXCLUDE (exchange_code, kind, sector) FROM frx"

INSTRUMENT_SEGMENT_MEAN_REPORT_SQL = _mean_report(PANEL_WITH, "instrument_id")

INSTRUMENT_YEARLY_REPORT_SQL = _yearly_report(PANEL_WITH, "instrument_id")

INSTRUMENT_SEGMENT_MEDIAN_REPORT_SQL = _median_report(PANEL_WITH, "instrument_id", "count")

EXCHANGE_SEGMENT_MEAN_REPORT_SQL = _mean_report(PANEL_WITH, "exchange_code", "frx")

SECTOR_SEGMENT_MEAN_REPORT_SQL = _mean_report(PANEL_WITH, "sector", "frx")

KIND_SEGMENT_MEAN_REPORT_SQL = _mean_report(PANEL_WITH, "kind", "frx")

EXCHANGE_YEARLY_REPORT_SQL = _yearly_report(PANEL_WITH, "exchange_code", "frx")

EXCHANGE_SEGMENT_MEDIAN_REPORT_SQL = _median_report(PANEL_WITH, "exchange_code", "count", "frx")

EXCHANGE_SEGMENT_MEDIAN_REPORT_NONNULL_SQL = _median_report(PANEL_WITH, "exchange_code", "drop", "frx")

HORIZON_COVERAGE_REPORT_SQL = (
    PANEL_WITH
    + """,
classed AS (
  SELECT l.instrument_id, l.horizon,
         CASE WHEN censored THEN 'censored' WHEN exit_row_number IS NULL THEN 'unmatched'
              WHEN ret IS NOT NULL THEN 'with_return' ELSE 'null_price' END AS klass
  FROM long l WHERE trade_date >= DATE '1998-01-01'
)
SELECT a.exchange_code, c.horizon, count(*) AS entries,
       count(*) FILTER (WHERE klass = 'with_return') AS with_return,
       count(*) FILTER (WHERE klass = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE klass = 'censored') AS censored,
       count(*) FILTER (WHERE klass = 'null_price') AS null_price
FROM classed c JOIN attrs a USING (instrument_id)
GROUP BY a.exchange_code, c.horizon"""
)

SERIES_GAP_REPORT_SQL = (
    "WITH "
    + _series_cte("daily_closes", "instrument_id")
    + """,
kept AS (SELECT * FROM series_all WHERE close_price IS NULL OR close_price > 0),
gaps AS (
  SELECT instrument_id, trade_date,
         trade_date - lag(trade_date) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS gap
  FROM kept
)
SELECT instrument_id, count(*) AS rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days, count(*) FILTER (WHERE gap > 10) AS gaps_over_10
FROM gaps GROUP BY instrument_id"""
)

CONFLICTING_REVISIONS_SQL = """
WITH dated AS (SELECT * FROM daily_closes WHERE trade_date IS NOT NULL),
per_day AS (
  SELECT instrument_id, trade_date,
         count(DISTINCT close_price) + max(CASE WHEN close_price IS NULL THEN 1 ELSE 0 END) AS distinct_closes,
         count(*) AS rows, max(received_at) AS latest
  FROM dated GROUP BY instrument_id, trade_date
),
latest_rows AS (
  SELECT d.instrument_id, d.trade_date,
         count(DISTINCT d.close_price) + max(CASE WHEN d.close_price IS NULL THEN 1 ELSE 0 END) AS latest_values
  FROM dated d JOIN per_day p
    ON d.instrument_id = p.instrument_id AND d.trade_date = p.trade_date AND d.received_at = p.latest
  GROUP BY d.instrument_id, d.trade_date
),
winners AS (
  SELECT instrument_id, trade_date, close_price AS winner FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date
                                 ORDER BY received_at DESC, close_price DESC NULLS LAST) AS pick
    FROM dated) WHERE pick = 1
)
SELECT p.instrument_id, p.trade_date, CAST(p.distinct_closes AS BIGINT) AS distinct_closes, p.rows, w.winner,
       l.latest_values > 1 AS same_time_conflict
FROM per_day p JOIN latest_rows l USING (instrument_id, trade_date) JOIN winners w USING (instrument_id, trade_date)
WHERE p.distinct_closes > 1
"""


# Quote lines

QUOTE_LINES_PARSED_SQL = r"""
WITH lines AS (
  SELECT line_id, feed_file, line_no, received_at,
         list_transform(string_split(raw_line, ','), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS f
  FROM quote_lines
  WHERE regexp_replace(raw_line, '^[ \t]+|[ \t]+$', '', 'g') <> ''
),
body AS (SELECT * FROM lines WHERE lower(f[1]) <> 'exchange_code'),
lookup AS (
  SELECT upper(regexp_replace(e.exchange_code, '^[ \t]+|[ \t]+$', '', 'g')) AS code,
         upper(regexp_replace(i.ticker, '^[ \t]+|[ \t]+$', '', 'g')) AS ticker,
         max(i.instrument_id) AS instrument_id
  FROM instruments i JOIN exchanges e USING (exchange_id)
  GROUP BY 1, 2 HAVING count(*) = 1
),
typed AS (
  SELECT b.*,
         len(f) = 4 AS four,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(f[3], '%Y-%m-%d')::DATE END AS d,
         len(f) = 4 AND (f[4] = '' OR upper(f[4]) = 'NA') AS no_price,
         CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[+-]?[0-9]*(\.[0-9]*)?') AND regexp_matches(f[4], '[0-9]')
              THEN round(TRY_CAST(f[4] AS DECIMAL(38,10)), 2) END AS p
  FROM body b
),
classified AS (
  SELECT t.*, l.instrument_id AS iid,
         CASE WHEN NOT four THEN 'bad_format'
              WHEN d IS NULL OR strftime(d, '%Y-%m-%d') <> f[3] THEN 'bad_date'
              WHEN NOT (no_price OR coalesce(p > 0 AND p < 1000000, false)) THEN 'bad_price'
              WHEN l.instrument_id IS NULL THEN 'unknown_instrument'
              ELSE 'ok' END AS status
  FROM typed t LEFT JOIN lookup l ON four AND l.code = upper(t.f[1]) AND l.ticker = upper(t.f[2])
)
SELECT line_id, feed_file, line_no,
       CASE WHEN status = 'ok' THEN iid END AS instrument_id,
       CASE WHEN status = 'ok' THEN d END AS trade_date,
       CASE WHEN status = 'ok' AND NOT no_price THEN CAST(p AS DECIMAL(8,2)) END AS close_price,
       status, received_at
FROM classified
"""

QUOTE_REJECT_SUMMARY_SQL = (
    "SELECT status, count(*) AS lines FROM (" + QUOTE_LINES_PARSED_SQL + ") GROUP BY status"
)

MERGE_QUOTE_BACKFILL_SQL = (
    "WITH parsed AS (" + QUOTE_LINES_PARSED_SQL + "),\n"
    + "candidates AS (SELECT instrument_id, trade_date, close_price, received_at FROM daily_closes "
    + "UNION ALL SELECT instrument_id, trade_date, close_price, received_at FROM parsed WHERE status = 'ok'),"
    + _series_cte("candidates", "instrument_id")
    + "\nSELECT instrument_id, trade_date, close_price, received_at, revisions FROM series_all "
    + "WHERE close_price IS NULL OR close_price > 0"
)

NEW_HIGH_ALERTS_SQL = (
    PANEL_WITH
    + "\nSELECT instrument_id, trade_date, close_price, prev_high FROM flags "
    + "WHERE flag = 'y' AND close_price IS NOT NULL"
)

RUNNING_HIGH_SUMMARY_SQL = (
    PANEL_WITH
    + """,
per AS (
  SELECT instrument_id, max(trade_date) AS last_trade_date, max(close_price) AS all_time_high,
         count(*) FILTER (WHERE flag = 'y') AS new_high_days
  FROM flags GROUP BY instrument_id
)
SELECT p.instrument_id, p.last_trade_date, p.all_time_high,
       (SELECT min(f.trade_date) FROM flags f WHERE f.instrument_id = p.instrument_id
          AND f.close_price = p.all_time_high) AS high_date,
       p.new_high_days
FROM per p"""
)

INGEST_QUOTE_LINES_SQL = (
    "SELECT line_id, feed_file, line_no, instrument_id, trade_date, close_price, status FROM ("
    + QUOTE_LINES_PARSED_SQL
    + ")"
)

PRICE_SCAN_SQL = (
    "SELECT instrument_id, exchange_code, trade_date, close_price, volume, source, received_at FROM daily_closes"
)


def _drawdown_report(with_: str, key: str, group: str | None = None) -> str:
    """Mean and worst drawdown per group and segment; the low comes from a per-row window frame.

    ``key`` is the series key; ``group`` (default: the series key) an
    attribute column from ``attrs`` to pool the series by.
    """
    pooled = group is not None
    group = group or key
    dd = f"least({_return_sql('close_price', 'low')}, 0)"
    cols = {label: [] for label in ("all", "new")}
    for n in HORIZONS:
        for label, cond in (("all", f"horizon = {n}"), ("new", f"horizon = {n} AND flag = 'y'")):
            value = f"CASE WHEN {cond} THEN dd END"
            cols[label] += [f"{mean_sql(value)} AS yr{n}_mean_drawdown", f"min({value}) AS yr{n}_worst_drawdown"]
    return (
        with_
        + f""",
lows AS (
  SELECT *, min(close_price) OVER (PARTITION BY {key}, horizon ORDER BY rn
                                   ROWS BETWEEN 1 FOLLOWING AND coalesce(exit_row_number - rn, 0) FOLLOWING) AS low
  FROM long
),
dd AS (
  SELECT {"a." + group if pooled else key} AS {group}, flag, horizon,
         CASE WHEN NOT censored AND close_price IS NOT NULL AND raw_exit_price IS NOT NULL THEN {dd} END AS dd
  FROM lows {f"JOIN attrs a USING ({key})" if pooled else ""} WHERE trade_date >= DATE '1998-01-01'
)
SELECT {group}, 'all_trades' AS segment, {", ".join(cols["all"])} FROM dd GROUP BY {group}
UNION ALL SELECT {group}, 'new_high_trades' AS segment, {", ".join(cols["new"])} FROM dd GROUP BY {group}"""
    )


DRAWDOWN_AFTER_HIGH_REPORT_SQL = _drawdown_report(INDEX_WITH, "index_id")

EXCHANGE_DRAWDOWN_REPORT_SQL = _drawdown_report(PANEL_WITH, "instrument_id", "exchange_code")

def _streak_report(with_: str, key: str, source: str, group: str | None = None) -> str:
    """Runs of new highs from lag-based run starts; pooled by ``group`` from ``attrs`` when given."""
    pooled = group is not None
    group = group or key
    join = f"JOIN attrs a USING ({key})" if pooled else ""
    group_col = f"a.{group}" if pooled else f"r.{key}"
    return (
        with_
        + f""",
starts AS (
  SELECT *, CASE WHEN is_new_high_yn = 'y'
                  AND coalesce(lag(is_new_high_yn) OVER (PARTITION BY {key} ORDER BY trade_date), 'n') = 'n'
                 THEN 1 ELSE 0 END AS is_start
  FROM {source}
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY {key} ORDER BY trade_date) AS run_id FROM starts
),
runs AS (
  SELECT {key}, run_id, max(trade_date) AS run_end, count(*) AS run_days,
         arg_max(struct_pack({", ".join(f"r{n} := yr{n}_gain_percent" for n in HORIZONS)}), trade_date) AS last_day
  FROM numbered WHERE is_new_high_yn = 'y' GROUP BY {key}, run_id
)
SELECT {group_col} AS {group}, r.run_days, count(*) AS runs,
       {", ".join(f"{mean_sql(f'r.last_day.r{n}')} AS yr{n}_gain_perc" for n in HORIZONS)}
FROM runs r {join} WHERE r.run_end >= DATE '1998-01-01' GROUP BY {group_col}, r.run_days"""
    )


NEW_HIGH_STREAK_REPORT_SQL = _streak_report(ALL_DATES_WITH, "index_id", "fr")

_PANEL_ALL_DATES_WITH = (
    "WITH "
    + _series_cte("daily_closes", "instrument_id")
    + ",\nseries AS (SELECT instrument_id, trade_date, close_price FROM series_all "
    + "WHERE close_price IS NULL OR close_price > 0)"
    + _forward_ctes("instrument_id", start=None)
    + """,
attrs AS (
  SELECT i.instrument_id, e.exchange_code FROM instruments i JOIN exchanges e ON i.exchange_id = e.exchange_id
)"""
)

EXCHANGE_NEW_HIGH_STREAK_REPORT_SQL = _streak_report(_PANEL_ALL_DATES_WITH, "instrument_id", "fr", "exchange_code")


def _yearly_share() -> str:
    means = []
    for n in HORIZONS:
        means.append(f"{mean_sql(f'yr{n}_gain_percent')} AS all_trades_yr{n}_gain_perc")
        means.append(
            f"{mean_sql(f'CASE WHEN is_new_high_yn = ' + chr(39) + 'y' + chr(39) + f' THEN yr{n}_gain_percent END')} "
            f"AS new_high_trades_yr{n}_gain_perc"
        )
    h = "count(*) FILTER (WHERE is_new_high_yn = 'y')"
    share = f"CAST(CAST((20000 * {h} + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(5,4))"
    return (
        PANEL_WITH
        + f"\nSELECT exchange_code, CAST(year(trade_date) AS INTEGER) AS trade_year, count(*) AS entries, "
        + f"{h} AS new_high_entries, {share} AS new_high_share, {', '.join(means)} "
        + "FROM frx GROUP BY exchange_code, year(trade_date)"
    )


YEARLY_NEW_HIGH_SHARE_SQL = _yearly_share()

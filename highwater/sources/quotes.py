"""Parsing raw vendor quote lines (``exchange_code,ticker,trade_date,close_price``).

Backfills and re-sends arrive as unparsed CSV lines. Each line is classified
with column expressions only (split, trim, regular expressions, ``try_``
casts), so parsing runs inside whole-stage code generation with no Python
per row. Nothing fails on a bad line: it gets a status instead.

Statuses, checked in this order:

* ``bad_format``: not exactly 4 comma-separated fields;
* ``bad_date``: the date is not a valid ``yyyy-mm-dd``;
* ``bad_price``: the price is not empty, ``NA`` (any case) or an ASCII
  decimal with optional sign that rounds (half away from zero, 2 places) to
  above 0 and below 1,000,000;
* ``unknown_instrument``: not exactly one instrument has that exchange code
  and ticker (both compared trimmed and upper-cased);
* ``ok``.

Blank lines and header lines (first field ``exchange_code``, any case) are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highwater.functions.arithmetic import PRICE

STATUSES = ("ok", "bad_format", "bad_date", "bad_price", "unknown_instrument")
# Spaces and tabs around a line or a field are not part of the value.
# \z is the very end; $ would also match before a final line end.
_EDGE_BLANKS = r"^[ \t]+|[ \t]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?\z"
_PRICE_LIMIT = 1000000


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_BLANKS, "")


def rounded_price(text: Column) -> Column:
    """An ASCII decimal string rounded half away from zero to 2 places, or NULL if it is not one.

    Only the first three decimals decide the rounding, so the string is cut
    there before the cast: the result is exact however many digits follow.
    """
    is_decimal = text.rlike(_DECIMAL) & text.rlike(r"[0-9]")
    sign = F.regexp_extract(text, _DECIMAL, 1)
    whole = F.regexp_replace(F.regexp_extract(text, _DECIMAL, 2), r"^0+", "")
    frac = F.rpad(F.substring(F.regexp_extract(text, _DECIMAL, 3), 1, 3), 3, "0")
    digits = F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole), F.lit("."), frac)
    return F.when(is_decimal, F.round(digits.try_cast("decimal(38,3)"), 2))


def instrument_lookup(instruments: DataFrame, exchanges: DataFrame) -> DataFrame:
    """(exchange code, ticker) keys that name exactly one instrument: ``_code``, ``_ticker``, ``instrument_id``."""
    keyed = instruments.join(exchanges.select("exchange_id", "exchange_code"), "exchange_id").select(
        F.upper(_strip(F.col("exchange_code"))).alias("_code"),
        F.upper(_strip(F.col("ticker"))).alias("_ticker"),
        "instrument_id",
    )
    return (
        keyed.groupBy("_code", "_ticker")
        .agg(F.count(F.lit(1)).alias("_matches"), F.max("instrument_id").alias("instrument_id"))
        .where(F.col("_matches") == 1)
        .drop("_matches")
    )


def parse_quote_lines(quote_lines: DataFrame, instruments: DataFrame, exchanges: DataFrame) -> DataFrame:
    """One row per non-blank, non-header line: line_id, feed_file, line_no, instrument_id, trade_date, close_price, status.

    instrument_id, trade_date and close_price are NULL unless the status is
    'ok'; an empty or NA price is a NULL close with status 'ok'. ``received_at``
    of the line is kept as well.
    """
    fields = F.transform(F.split(F.col("raw_line"), ",", -1), _strip)
    lines = quote_lines.select(
        "line_id", "feed_file", "line_no", "received_at", "raw_line", fields.alias("_f")
    ).where((_strip(F.col("raw_line")) != "") & (F.lower(F.col("_f")[0]) != "exchange_code"))

    # get() yields NULL past the end of a short line instead of failing.
    date_text, price_text = F.get("_f", 2), F.get("_f", 3)
    four = F.size("_f") == 4
    parsed_date = F.when(date_text.rlike(_ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    no_price = (price_text == "") | (F.upper(price_text) == "NA")
    price = rounded_price(price_text)
    price_ok = no_price | (price.isNotNull() & (price > 0) & (price < _PRICE_LIMIT))
    staged = lines.select(
        "line_id",
        "feed_file",
        "line_no",
        "received_at",
        F.when(four, F.upper(F.get("_f", 0))).alias("_code"),
        F.when(four, F.upper(F.get("_f", 1))).alias("_ticker"),
        F.when(four, parsed_date).alias("_date"),
        F.when(four & ~no_price, price).alias("_price"),
        F.when(~four, F.lit("bad_format"))
        .when(parsed_date.isNull(), F.lit("bad_date"))
        .when(~price_ok, F.lit("bad_price"))
        .alias("_early"),
    )
    resolved = staged.join(instrument_lookup(instruments, exchanges), ["_code", "_ticker"], "left")
    status = F.coalesce(
        F.col("_early"), F.when(F.col("instrument_id").isNull(), F.lit("unknown_instrument")), F.lit("ok")
    )
    is_ok = status == "ok"
    return resolved.select(
        "line_id",
        "feed_file",
        "line_no",
        F.when(is_ok, F.col("instrument_id")).alias("instrument_id"),
        F.when(is_ok, F.col("_date")).alias("trade_date"),
        F.when(is_ok, F.col("_price")).cast(PRICE).alias("close_price"),
        status.alias("status"),
        "received_at",
    )


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Lines per status, for statuses that occur."""
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def ok_closes(parsed: DataFrame) -> DataFrame:
    """Parsed lines usable as feed rows: instrument_id, trade_date, close_price, received_at."""
    return parsed.where(F.col("status") == "ok").select("instrument_id", "trade_date", "close_price", "received_at")

"""highwater: does buying at an all-time high pay? Forward-return analytics on Spark.

The package turns raw vendor price feeds into clean daily series, flags the
days that set a new all-time high, matches every entry day to its exit one,
three and five years later with a tolerant backward as-of search, and
compares new-high entries with all entries by mean, median and entry year.

Subpackages:

* ``sources``: typed scans of the feeds, latest-revision loads, quote-line
  parsing, and stored tables (replace and versioned upsert).
* ``functions``: column expressions for calendar shifts and exact decimals.
* ``operators``: DataFrame operators: series windows, as-of and band joins,
  histogram percent ranks and medians.
* ``plans``: end-to-end jobs: forward returns, reports, data-quality checks,
  incremental maintenance.
* ``streaming``: Structured Streaming jobs over the feed.
"""

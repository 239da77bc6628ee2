"""Ticker lists ("universes") landed as one row per file line.

Two layouts exist: ``Ticker,Code,Name`` and ``Symbol,Name,Sector``, each with
that header line; a list without a header is numbered ``n,ticker,name``.  The
layout of a list is read from its header line, so new lists need no code.
Fields follow CSV quoting, so quoted names may hold commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.fields import trimmed

# Header lines of the two layouts, and the fields (0-based) of ticker, name and
# sector in each.  A list with no header line is numbered: n,ticker,name.
LAYOUTS = {
    "Ticker,Code,Name": {"ticker": 0, "name": 2, "sector": None},
    "Symbol,Name,Sector": {"ticker": 0, "name": 1, "sector": 2},
}
NUMBERED = {"ticker": 1, "name": 2, "sector": None}

CSV_FIELDS = "f0 STRING, f1 STRING, f2 STRING, f3 STRING"


def _pick(fields: Column, layout: Column, part: str) -> Column:
    expr = None
    for header, spec in [*LAYOUTS.items(), (None, NUMBERED)]:
        index = spec[part]
        value = fields[f"f{index}"] if index is not None else F.lit(None).cast("string")
        cond = layout.isNull() if header is None else layout == header
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return trimmed(expr)


def list_lines(watchlists: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with their list's layout and CSV fields."""
    text = trimmed(F.col("line"))
    lines = watchlists.select("list_name", "line_no", text.alias("text"))
    headers = lines.where(F.col("text").isin(*LAYOUTS)).groupBy("list_name").agg(
        F.max("text").alias("layout")
    )
    content = lines.where((F.col("text") != F.lit("")) & ~F.col("text").isin(*LAYOUTS))
    return content.join(headers, "list_name", "left").withColumn(
        "fields", F.from_csv(F.col("text"), CSV_FIELDS, {"escape": '"'})
    )


def load_universe(watchlists: DataFrame) -> DataFrame:
    """One row per list entry: ticker, cashtag, name and sector (null outside the sector layout)."""
    lines = list_lines(watchlists)
    ticker = _pick(F.col("fields"), F.col("layout"), "ticker")
    return lines.select(
        "list_name",
        "line_no",
        ticker.alias("ticker"),
        F.concat(F.lit("$"), ticker).alias("cashtag"),
        _pick(F.col("fields"), F.col("layout"), "name").alias("name"),
        _pick(F.col("fields"), F.col("layout"), "sector").alias("sector"),
    )


def union_watchlists(watchlists: DataFrame) -> DataFrame:
    """Distinct tickers over all lists (case kept) with the number of lists holding each."""
    return (
        load_universe(watchlists)
        .where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count_distinct("list_name").cast("int").alias("lists"))
    )


#: The part of a list's ticker that a cashtag can name.
CASHTAG_PART = r"^[A-Z]*"


def ticker_sectors(watchlists: DataFrame) -> DataFrame:
    """One sector for each ticker, cut as in :func:`watchlist_tickers`; of several the least."""
    cut = F.regexp_extract(F.col("ticker"), CASHTAG_PART, 0)
    entries = load_universe(watchlists).select(cut.alias("ticker"), "sector")
    return entries.where("ticker != '' and sector != ''").groupBy("ticker").agg(F.min("sector").alias("sector"))


def watchlist_tickers(watchlists: DataFrame) -> DataFrame:
    """Tickers to match against cashtags: the leading run of A-Z of each entry."""
    cut = F.regexp_extract(F.col("ticker"), CASHTAG_PART, 0)
    return (
        load_universe(watchlists)
        .select(cut.alias("ticker"))
        .where(F.col("ticker") != F.lit(""))
        .distinct()
    )

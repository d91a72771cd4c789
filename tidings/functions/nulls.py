"""Missing-value markers and their null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a CSV reader of the collection jobs turns into null: the
# default missing-value markers of the pandas CSV reader. Matched exactly:
# case-sensitive and untrimmed.
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Values the cleaning step treats as "no value" in text columns.
TEXT_SENTINELS = ("", "nan", "None")


def null_if_in(col: Column, tokens) -> Column:
    """``col`` with every exact occurrence of one of ``tokens`` replaced by null."""
    return F.when(~col.isin(*tokens), col)


def csv_value(col: Column) -> Column:
    """The value a CSV reader produces for a raw cell: markers become null."""
    return null_if_in(col, CSV_NULL_TOKENS)

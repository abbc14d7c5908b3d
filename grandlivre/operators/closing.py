"""Closing a fiscal year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandlivre.functions.ids import id_to_string
from grandlivre.operators.checks import _sum, zero_total
from grandlivre.operators.ledger import combine_ledgers, drop_null_amounts, fiscal_year_filter
from grandlivre.operators.lookups import map_accounts
from grandlivre.schema import TOTAL
from grandlivre.sources.tables import Inputs


def closing_balances(inputs: Inputs, year: int, start_month: int = 10) -> DataFrame:
    """Balance-sheet accounts at the end of fiscal ``year``: ``company_code, gl_account, opening, movement, balance``.

    Accounts whose French number begins with 1 to 5 carry over; income and costs don't.
    Accounts count without a trailing '.0'. The test whether a parked document is posted
    uses all years. Repeated rows count each time and zero balances stay.
    """
    if inputs.carry is None:
        raise ValueError("closing a year needs the carry-forward table")
    moved = fiscal_year_filter(drop_null_amounts(combine_ledgers(inputs.posted, inputs.parked)), year, start_month, "posting_date")
    movements = moved.select("company_code", "gl_account", zero_total().alias("opening"), F.col("amount").alias("movement"))
    openings = inputs.carry.where(F.col("balance").isNotNull()).select("company_code", "gl_account", F.col("balance").alias("opening"), zero_total().alias("movement"))
    grouped = movements.unionByName(openings).groupBy("company_code", id_to_string("gl_account").alias("account"))
    # Any account of a group maps alike, since the mapping removes the '.0' as well.
    totals = grouped.agg(F.min("gl_account").alias("CompteNum"), _sum("opening").alias("opening"), _sum("movement").alias("movement"))
    carried = map_accounts(totals, inputs.masters.accounts).where(F.substring("CompteNum", 1, 1).isin(*"12345"))
    return carried.select("company_code", F.col("account").alias("gl_account"), "opening", "movement", (F.col("opening") + F.col("movement")).cast(TOTAL).alias("balance"))

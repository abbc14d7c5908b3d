"""Income and costs by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.operators.checks import _sum, zero_total
from grandlivre.schema import TOTAL


def monthly_results(lines: DataFrame, start_month: int = 10) -> DataFrame:
    """Result of each company by heading and month: ``company_code, heading, month, amount, year_to_date, previous_year``.

    Headings are the first two characters of the accounts of costs (6) and income (7);
    income counts positive. Every heading of a company has a row for every month in which
    the company has any such line, so that months compare. ``year_to_date`` starts with the
    fiscal year, ``previous_year`` is the same month a year earlier. Lines without a date
    don't count; a null company is a company of its own.

    The ledger is reduced to one total per company, heading and month before anything else.
    """
    counted = lines.where(F.substring("CompteNum", 1, 1).isin("6", "7") & F.col("EcritureDate").isNotNull())
    month = F.trunc("EcritureDate", "month").alias("month")
    totals = counted.groupBy("company_code", F.substring("CompteNum", 1, 2).alias("heading"), month).agg(_sum(F.col("Credit") - F.col("Debit")).alias("amount"))
    headings = totals.groupBy("company_code", "heading").agg(F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias("amounts"))
    months = F.array_distinct(F.flatten(F.collect_list(F.map_keys("amounts")).over(Window.partitionBy("company_code"))))
    rows = headings.withColumn("months", months).select("company_code", "heading", "amounts", F.explode("months").alias("month"))

    def amount_in(when):
        return F.coalesce(F.try_element_at("amounts", when), zero_total()).cast(TOTAL)

    fiscal_year = F.year(F.add_months("month", 13 - start_month))
    so_far = Window.partitionBy("company_code", "heading", fiscal_year).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("company_code", "heading", "month", amount_in(F.col("month")).alias("amount"), amount_in(F.add_months("month", -12)).alias("previous_year"))
    return rows.select("company_code", "heading", "month", "amount", F.sum("amount").over(so_far).cast(TOTAL).alias("year_to_date"), "previous_year")

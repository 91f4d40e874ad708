"""Open credit by age, as it stood at past month ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.sources.tables import Sources

MONTHS = 6
# Age classes in days: column, youngest and oldest.
AGES = (("days_0_30", 0, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("days_over_90", 91, None))


def month_ends(last: dt.date, months: int = MONTHS) -> list[dt.date]:
    """The last days of the month of ``last`` and of those before it, oldest first."""
    first = last.replace(day=1)
    ends = []
    for _ in range(months):
        ends.append((first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1))
        first = (first - dt.timedelta(days=1)).replace(day=1)
    return ends[::-1]


def credit_ageing(src: Sources, month: dt.date | None = None) -> DataFrame:
    """Open credit of each shop by invoice age at six month ends, up to that of
    ``month`` (any day of it; by default the month of the newest invoice).

    At each month end an invoice counts as its newest version known then said, so a
    later version never changes an earlier month end.  One pass picks the version
    for all month ends: a maximum per invoice and month end, which
    combines before the shuffle.  Invoices without a shop form one group per tenant.
    """
    versions = src.table("retailer_due_payment")
    month = month or versions.agg(F.max(F.to_date("Invoice_Date"))).first()[0]
    ends = month_ends(month) if month else []
    newest_first = F.struct(
        "Update_date",
        "Visit_Count",
        (-F.col("Balance_Amount")).alias("owed"),
        (~F.col("Active")).alias("closed"),
        "Invoice_Date",
        "Retailer_Id",
    )
    known = lambda end: F.col("Update_date").isNull() | (F.col("Update_date") < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    none = F.struct(F.lit(None).cast("date").alias("as_of"), F.max(F.when(F.lit(False), newest_first)).alias("v"))
    states = [F.struct(F.lit(end).alias("as_of"), F.max(F.when(known(end), newest_first)).alias("v")) for end in ends] or [none]
    at_ends = (
        versions.groupBy("Instance", "Invoice_Header_No").agg(F.array(*states).alias("states"))
        .select("Instance", F.inline("states"))
        .select("Instance", "as_of", "v.*")
        .where("NOT closed AND owed < 0 AND to_date(Invoice_Date) <= as_of")
        .select("Instance", "Retailer_Id", "as_of", F.negative("owed").alias("owed"), F.datediff("as_of", F.to_date("Invoice_Date")).alias("age"))
    )
    in_class = lambda low, high: (F.col("age") >= low) & (F.lit(True) if high is None else F.col("age") <= high)
    return at_ends.groupBy(F.col("Instance").alias("instance"), F.col("Retailer_Id").alias("retailer_id"), "as_of").agg(
        F.count(F.lit(1)).alias("invoices"),
        *[F.sum(F.when(in_class(low, high), F.col("owed")).otherwise(0)).cast("decimal(28,4)").alias(name) for name, low, high in AGES],
        F.sum("owed").cast("decimal(28,4)").alias("total"),
        F.max("age").alias("oldest_days"),
    )

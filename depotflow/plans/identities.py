"""Shop records that describe the same shop."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from depotflow.operators.components import components
from depotflow.operators.lineage import stored
from depotflow.sources.tables import Sources

# Tax number of sales to the general public, which any shop may carry.
GENERAL_PUBLIC = "xaxx010101000"


def plain(text: str | None) -> str | None:
    """Text without accents, case and extra white space; NULL if nothing is left."""
    if text is None:
        return None
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return " ".join(letters.lower().split()) or None


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    return texts.map(plain)


def retailer_identities(src: Sources) -> DataFrame:
    """The group of each shop record (tenant and id): ``group_id``, the smallest shop id in
    it, and the number of ``records``.

    Records are linked by a shared id, tax number, or name and zip code, as plain
    text, and links chain.  Spark has no function that takes accents off, so the texts
    pass through Arrow once.  Each shared value links its records to their smallest
    id, so a value in very many records makes as many links, not their square.
    """
    shops = src.table("retailer").select("Instance", "Retailer_Id", "Tax_Number", "Retailer_Name", "Zip_Code").distinct()
    shops = stored(shops.select(
        "Instance", "Retailer_Id", "Zip_Code", plain_text("Tax_Number").alias("tax"), plain_text("Retailer_Name").alias("name")
    ), "shop-texts")

    def shared(*values: Column) -> DataFrame:
        named = [v.alias(f"k{i}") for i, v in enumerate(values)]
        keyed = shops.select(F.col("Retailer_Id").alias("a"), *named).dropna(subset=[f"k{i}" for i in range(len(values))]).distinct()
        keys = [f"k{i}" for i in range(len(values))]
        return keyed.join(keyed.groupBy(*keys).agg(F.min("a").alias("b")), keys).where("a <> b").select("a", "b")

    links = reduce(DataFrame.union, [shared(F.nullif(F.col("tax"), F.lit(GENERAL_PUBLIC))), shared(F.col("name"), F.col("Zip_Code"))])
    roots = components(links)
    records = shops.select("Instance", "Retailer_Id").distinct()
    grouped = records.join(roots.withColumnRenamed("node", "Retailer_Id"), "Retailer_Id", "left")
    grouped = grouped.select("Instance", "Retailer_Id", F.coalesce("root", "Retailer_Id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("records"))
    return grouped.join(sizes, "group_id").select(
        F.col("Instance").alias("instance"), F.col("Retailer_Id").alias("retailer_id"), "group_id", "records"
    )

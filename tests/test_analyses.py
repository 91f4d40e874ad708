"""Credit by age, forecasts, shop identities and broken references."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from depotflow.operators.components import components
from depotflow.plans import credit, identities, product_sales
from depotflow.sources import Sources
from tests.helpers import bag
from tests.test_field import build


def test_month_ends():
    ends = [dt.date(2023, 9, 30), dt.date(2023, 10, 31), dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert credit.month_ends(dt.date(2024, 2, 11)) == ends


def test_later_versions_never_change_earlier_month_ends(spark, data_root):
    root = f"{data_root}/sf0.01"
    src = Sources(spark, root)
    month = dt.date(2025, 4, 9)
    past = src.table("retailer_due_payment").where("Update_date IS NULL OR Update_date < TIMESTAMP_NTZ'2025-05-01'")
    known = credit.credit_ageing(Sources(spark, root, tables={"retailer_due_payment": past}), month)
    assert bag(credit.credit_ageing(src, month).collect()) == bag(known.collect())
    assert credit.credit_ageing(Sources(spark, root, tables={"retailer_due_payment": past.where("false")})).isEmpty()


def test_sales_with_circular_and_missing_parents(build):
    sku = lambda i, parent: {"Instance": "National", "Active": True, "Product_Id": i, "Product_Parent_Id": parent, "Product_Code": f"p{i}", "Product_Level_Id": 5}
    order = {"Instance": "National", "Active": True, "Sales_Order_Header_Id": 1, "Date": dt.datetime(2025, 3, 9)}
    lines = [{"Instance": "National", "Active": True, "Sales_Order_Header_Id": 1, "Product_Id": p, "Line_Value": D(1)} for p in (1, 1, 4, 6, 99, None)]
    src = build(product=[sku(1, 2), sku(2, 3), sku(3, 1), sku(4, 4), sku(6, 7)], sales_order_header=[order], sales_order_detail=lines)
    got = {r.product_id: (r.orders, r.lines, r.value) for r in product_sales.product_tree_sales(src).collect()}
    assert got == {1: (1, 2, 2), 2: (1, 2, 2), 3: (1, 2, 2), 4: (1, 1, 1), 6: (1, 1, 1), None: (1, 2, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shops_are_grouped_as_by_plain_search(spark, data_root, folder):
    src = Sources(spark, f"{data_root}/{folder}")
    shops = src.table("retailer").collect()
    shared = defaultdict(set)
    for r in shops:
        tax, name = identities.plain(r.Tax_Number), identities.plain(r.Retailer_Name)
        if tax and tax != identities.GENERAL_PUBLIC:
            shared["tax", tax].add(r.Retailer_Id)
        if name and r.Zip_Code is not None:
            shared["name", name, r.Zip_Code].add(r.Retailer_Id)
    group = {r.Retailer_Id: r.Retailer_Id for r in shops}
    changed = True
    while changed:
        changed = False
        for ids in shared.values():
            low = min(group[i] for i in ids)
            changed |= any(group[i] != low for i in ids)
            group |= dict.fromkeys(ids, low)
    records = {(r.Instance, r.Retailer_Id) for r in shops}
    sizes = Counter(group[i] for _, i in records)
    want = [(t, i, group[i], sizes[group[i]]) for t, i in records]
    assert bag(identities.retailer_identities(src).collect()) == bag(want)
    assert max(sizes.values()) > 1


def test_text_is_compared_without_accents_case_and_spaces():
    assert identities.plain("  TIENDA \tÑandú ") == identities.plain("tienda ñandú") == "tienda nandu"
    assert identities.plain(" ́ ") is None is identities.plain(None)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 500)]
    got = dict(components(spark.createDataFrame(chain + star + [(5, 5)], "a bigint, b bigint")).collect())
    assert got == dict.fromkeys(range(1, 301), 0) | dict.fromkeys(range(1001, 1500), 1000)

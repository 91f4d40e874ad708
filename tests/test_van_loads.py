import datetime as dt
from decimal import Decimal

from depotflow import queries
from depotflow.operators.filters import on_day
from depotflow.operators.joins import lines_of
from depotflow.plans import facts, routes
from depotflow.sources import Sources, TableStore
from tests.helpers import bag, write_tables

D = dt.date(2025, 3, 4)


def ts(h, m=0):
    return dt.datetime(2025, 3, 4, h, m)


def _tiny(spark, tmp_path, sf001):
    uom = [
        {"Lov_Id": 861, "Lov_Code": "CHA", "Lov_Type": "PRODUCT_UOM", "Lov_name": "Tray", "Instance": "National", "Active": True},
        # the same unit twice (another stamp) must not double lines
        {"Lov_Id": 861, "Lov_Code": "CHA", "Lov_Type": "PRODUCT_UOM", "Lov_name": "Tray", "Instance": "National", "Active": False},
        {"Lov_Id": 862, "Lov_Code": "BOL", "Lov_Type": "PRODUCT_UOM", "Lov_name": "Bag", "Instance": "National", "Active": True},
        {"Lov_Id": 861, "Lov_Code": "CHA", "Lov_Type": "PRODUCT_UOM", "Lov_name": "TRAY", "Instance": "Regional", "Active": True},
    ]
    hdr = dict(Sales_Center_Id=1, Route_Id=10, User_Id=100, Status="A", Instance="National")
    tables = {
        "list_value": uom,
        "sales_center": [{"Sales_Center_Id": 1, "Sales_Center_Code": "0201", "Instance": "National", "Active": True},
                         {"Sales_Center_Id": 1, "Sales_Center_Code": "0299", "Instance": "Regional", "Active": True}],
        "route": [{"Route_Id": 10, "Sales_Center_Id": 1, "Route_Code": "1001", "Instance": "National", "Active": True}],
        "app_user": [{"User_Id": 100, "Sales_Center_Id": 1, "User_Code": "V1", "Instance": "National", "Active": True, "User_Position_Level_Id": 8}],
        "product": [{"Product_Id": 5, "Product_Level_Id": 5, "Product_Code": "SKU5", "Short_Description": "Pan", "Instance": "National", "Active": True},
                    {"Product_Id": 5, "Product_Level_Id": 5, "Product_Code": "SKU5R", "Short_Description": "Pan R", "Instance": "Regional", "Active": True}],
        "van_load_header": [
            dict(hdr, Van_Load_Header_Id=1, Reference_No="R1", Date=ts(8), Submitted_Date=ts(9)),
            # a header without lines
            dict(hdr, Van_Load_Header_Id=2, Reference_No="R2", Date=ts(8), Submitted_Date=ts(9)),
            # status with a trailing space is not accepted
            dict(hdr, Van_Load_Header_Id=3, Reference_No="R3", Date=ts(8), Status="A ", Submitted_Date=ts(9)),
            # another day
            dict(hdr, Van_Load_Header_Id=4, Reference_No="R4", Date=dt.datetime(2025, 3, 5, 8), Submitted_Date=ts(9)),
            # the other tenant reuses id 1 with its own codes
            dict(hdr, Van_Load_Header_Id=1, Reference_No="X1", Date=ts(10), Submitted_Date=ts(11), Instance="Regional"),
        ],
        "van_load_detail": [
            {"Van_Load_Header_Id": 1, "Product_Id": 5, "Load_Uom_Id": 861, "Load_Qty": 3, "Load_Value": Decimal("30.5"), "Instance": "National"},
            {"Van_Load_Header_Id": 1, "Product_Id": 5, "Load_Uom_Id": 862, "Load_Qty": None, "Load_Value": Decimal("1"), "Instance": "National"},
            {"Van_Load_Header_Id": 1, "Product_Id": 5, "Load_Uom_Id": 999, "Load_Qty": 7, "Load_Value": None, "Instance": "National"},
            {"Van_Load_Header_Id": 3, "Product_Id": 5, "Load_Uom_Id": 861, "Load_Qty": 1, "Load_Value": Decimal("1"), "Instance": "National"},
            {"Van_Load_Header_Id": 4, "Product_Id": 5, "Load_Uom_Id": 861, "Load_Qty": 2, "Load_Value": Decimal("2"), "Instance": "National"},
            {"Van_Load_Header_Id": 1, "Product_Id": 5, "Load_Uom_Id": 861, "Load_Qty": 4, "Load_Value": Decimal("4"), "Instance": "Regional"},
        ],
    }
    return write_tables(spark, str(tmp_path / "raw"), sf001, tables)


def test_units_tenants_and_headers_without_lines(spark, tmp_path, sf001):
    src = Sources(spark, _tiny(spark, tmp_path, sf001))
    rows = {(r.sc_code, r.reference_no, r.product_code): r for r in facts.van_loads(src, D).collect()}
    assert set(rows) == {("0201", "R1", "SKU5"), ("0201", "R2", None), ("0299", "X1", "SKU5R")}
    r1 = rows[("0201", "R1", "SKU5")]
    # the NULL bag quantity is skipped by the sum, the unknown unit adds 0
    assert (r1.tray, r1.bag, r1.piece, r1.load_value) == (3, 0, 0, Decimal("31.5000"))
    r2 = rows[("0201", "R2", None)]
    assert (r2.tray, r2.bag, r2.piece, r2.load_value) == (0, 0, 0, None)
    # 'TRAY' is not 'Tray': case counts
    x1 = rows[("0299", "X1", "SKU5R")]
    assert (x1.tray, x1.route_code) == (0, None)


def test_slice_replace_laws(spark, tmp_path, sf001):
    src = Sources(spark, _tiny(spark, tmp_path, sf001))
    store = TableStore(spark, str(tmp_path / "out"))
    d2 = dt.date(2025, 3, 5)
    store.replace_slice(facts.van_loads(src, d2), "van_loads", "date", d2)
    store.replace_slice(facts.van_loads(src, D), "van_loads", "date", D)
    once = sorted(map(tuple, store.read("van_loads").collect()), key=str)
    store.replace_slice(facts.van_loads(src, D), "van_loads", "date", D)
    assert sorted(map(tuple, store.read("van_loads").collect()), key=str) == once
    assert store.read("van_loads").where("date = DATE'2025-03-05'").count() == 1
    # an empty result empties its day and leaves the others
    empty = facts.van_loads(src, D).limit(0)
    store.replace_slice(empty, "van_loads", "date", D)
    left = store.read("van_loads").collect()
    assert [r.date for r in left] == [d2]


def test_lines_of_other_days_do_not_move(spark, sf001):
    src = Sources(spark, sf001)
    ctx = queries.snapshot_context(src)
    day = src.table("van_load_header").where(on_day("Date", ctx.day))
    lines = lines_of(src.table("van_load_detail"), day, ["Van_Load_Header_Id", "Instance"])
    wanted = src.table("van_load_detail").join(day.select("Van_Load_Header_Id", "Instance").distinct(), ["Van_Load_Header_Id", "Instance"])
    assert bag(lines.select("Van_Load_Header_Id", "Product_Id", "Load_Qty").collect()) == bag(
        wanted.select("Van_Load_Header_Id", "Product_Id", "Load_Qty").collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send around
    try:
        plans = {f.__name__: f(src, ctx.day)._jdf.queryExecution().executedPlan().toString()
                 for f in (facts.van_loads, facts.cost_centre_orders, routes.van_load_status)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {name for name, plan in plans.items() if "LeftSemi, BuildRight" in plan} == set(plans)

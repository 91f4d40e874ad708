"""Field facts, position lookups and order facts on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from depotflow.plans import audit_scopes, facts, field, masters, routes
from depotflow.sources import Sources, TableStore
from tests.helpers import write_tables

DAY = dt.date(2025, 3, 10)
T = dt.datetime(2025, 3, 10, 9)
BASE = {"Instance": "National", "Active": True, "Created_Date": T}

CENTRES = [{**BASE, "Sales_Center_Id": 1, "Sales_Center_Code": "021", "Sales_Center_Name": "North", "Lead_Time": 9}]
ROUTES = [{**BASE, "Route_Id": 5, "Sales_Center_Id": 1, "Group_Id": 70, "Route_Code": "0005", "Route_Name": "Five", "Cost_Center": "561"}]
USERS = [
    {**BASE, "User_Id": 10, "User_Code": "V1", "First_Name": "Ana", "Last_Name": "Ruiz", "Sales_Center_Id": 1, "User_Type_Id": 911, "Role_Id": 3},
    {**BASE, "User_Id": 20, "User_Code": "S2", "First_Name": "Eva", "Last_Name": "Gil", "Sales_Center_Id": 1, "User_Position_Level_Id": 7},
    {**BASE, "User_Id": 21, "User_Code": "S1", "First_Name": "Leo", "Last_Name": "Paz", "Sales_Center_Id": 1, "User_Position_Level_Id": 7},
]
MAPPED = [{**BASE, "Seller_Id": 10, "Sales_Center_Id": 1, "Route_Id": 5}]
SHOPS = [{**BASE, "Retailer_Id": 30, "Retailer_Code": "R30", "Retailer_Name": "Shop", "Format_Channel_Id": 4}]
CODES = [
    {**BASE, "Lov_Id": 911, "Lov_Code": "PRE", "Lov_Type": "SELLER_TYPE", "Lov_name": "Pre"},
    {**BASE, "Lov_Id": 4, "Lov_Code": "F", "Lov_Type": "FORMAT_CHANNEL_TYPE", "Lov_name": "Format"},
    {**BASE, "Lov_Id": 861, "Lov_Code": "TR", "Lov_Type": "PRODUCT_UOM", "Lov_name": "TRAY"},
    {**BASE, "Lov_Id": 500, "Lov_Code": "C", "Lov_Type": "PAYMENT_TYPE", "Lov_name": "Efectivo"},
    {**BASE, "Lov_Id": 501, "Lov_Code": "X", "Lov_Type": "PAYMENT_TYPE", "Lov_name": "Other"},
]
PRODUCTS = [{**BASE, "Product_Id": 100, "Product_Level_Id": 5, "Product_Code": "P100", "Full_Description": "Bread", "Short_Description": "Brd",
             "Uom_Group_Id": 9, "Modified_By": 20, "Modified_Date": T}]


@pytest.fixture
def build(spark, sf001, tmp_path):
    """Write the shared tables, changed or extended ones, and optional ones."""

    def write(optional=None, **tables):
        shared = {
            "sales_center": CENTRES, "route": ROUTES, "app_user": USERS, "user_route_mapping": MAPPED,
            "retailer": SHOPS, "list_value": CODES, "product": PRODUCTS,
        }
        root = write_tables(spark, str(tmp_path / f"raw{len(list(tmp_path.iterdir()))}"), sf001, shared | tables)
        for name, (schema, rows) in (optional or {}).items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
        return Sources(spark, root)

    return write


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_visits(build):
    at = dt.datetime(2025, 3, 10, 11)
    raw = {"retailer_visit_header": (field.VISIT, [
        (7, 1, 5, 30, at, at, at, 19.5, -99.0, "National"),
        (7, 1, 5, 30, at, at, at, 19.5, -99.0, "National"),  # a copy
        (8, 1, 5, 30, at + dt.timedelta(days=1), at, at, None, None, "National"),  # the next day
        (9, 1, 5, 99, at, at, at, None, None, "National"),  # unknown shop
    ])}
    (got,) = rows(field.visits(build(raw), DAY))
    assert (got["sales_center_code"], got["route_code"], got["seller"], got["retailer_code"], got["trip_id"]) == ("021", "0005", "V1", "R30", 7)
    assert field.visits(build(), DAY).count() == 0


SETTLED = {
    "trip": (field.TRIP, [
        (7, 70, 1, 5, "C", T, T, "National", True),
        (8, 80, 1, 5, "O", T, T - dt.timedelta(days=3), "National", True),  # not settled
        (9, 90, 1, 5, "C", T, T - dt.timedelta(days=40), "National", True),  # too old
    ]),
    "route_stock_settlement_header": (field.STOCK_SETTLEMENT, [(70, 700, None, "National", True), (70, 701, None, "National", False)]),
    "route_cash_settlement_header": (field.CASH_SETTLEMENT, [(700, 7000, T, None, "National", True)]),
    "route_cash_settlement_detail": (field.PAYMENT, [(7000, 500, None, None, None, "National", True), (7000, 501, None, None, None, "National", True)]),
}


def test_settlements_and_payments(spark, build, tmp_path):
    src = build(SETTLED)
    got = {r["trip_id"]: r for r in rows(field.trip_settlements(src, DAY))}
    assert set(got) == {7, 8} and got[7]["settled_date"] == T and got[8]["settled_date"] is None
    (paid,) = rows(field.settlement_payments(src, DAY))
    assert (paid["payment_method"], paid["route_code"]) == ("Efectivo", "0005")
    store = TableStore(spark, str(tmp_path / "out"))
    for _ in range(2):
        store.upsert(field.trip_settlements(src, DAY), "t", list(field.TRIP_KEY), partition_by="created_on")
    assert store.read("t").count() == 2


def test_van_unloads(build):
    raw = SETTLED | {
        "van_unload_header": (field.UNLOAD, [(7, 1, "National")]),
        "van_unload_detail": (field.UNLOAD_LINE, [(1, 100, 0, 5, "National"), (1, 100, 0, 2, "National"), (1, 100, 1003, 4, "National"), (1, 100, 77, 9, "National")]),
    }
    got = {r["product_code"]: r for r in rows(field.van_unloads(build(raw), DAY))}
    assert [got["P100"][c] for c in field.UNLOAD_REASONS] == [7, 0, 4, 0]
    assert [got[None][c] for c in field.UNLOAD_REASONS] == [0, 0, 0, 0]


def test_goods_receipts(build):
    raw = {
        "asn_header": (field.RECEIPT, [(1, 1, T, "G1", "National")]),
        "asn_detail": (field.RECEIPT_LINE, [(1, 100, 25, 20, None, 0, 5, "National"), (1, 999, 1, 1, 1, 1, 1, "National")]),
        "product_uom_group_mapping": (
            "Uom_Group_Id bigint, Product_Uom_Type_ID bigint, conversion_uom_type_id bigint, Conversion_Qty int, Is_Default_Uom boolean, Instance string, Active boolean",
            [(9, 861, 860, 10, False, "National", True)],
        ),
    }
    (one,) = rows(field.goods_receipts(build(raw), DAY))
    assert (one["expected_trays"], one["expected_pieces"], one["received_trays"], one["damaged_pieces"]) == (2.5, 5, 2, 0)


POSITIONS = {
    "position": ("Position_Id bigint, Parent_Id bigint, Position_Name string, Instance string",
                 [(1, 2, "Seller 1", "National"), (2, None, "Supervisor North", "National")]),
    "position_user_mapping": ("User_Id bigint, Position_Id bigint, Instance string",
                              [(10, 1, "National"), (20, 2, "National"), (21, 2, "National")]),
}


def test_each_load_line_has_one_supervisor_at_most(build):
    loads = {
        "van_load_header": [{**BASE, "Van_Load_Header_Id": i, "Sales_Center_Id": 1, "Route_Id": 5, "User_Id": 10, "Reference_No": str(i),
                             "Date": T, "Submitted_Date": T, "Status": "A"} for i in (1, 2)],
        "van_load_detail": [{**BASE, "Van_Load_Header_Id": 1, "Product_Id": 100, "Load_Uom_Id": 861, "Load_Qty": q} for q in (1, 2, 3)],
    }
    got = rows(routes.van_load_status(build(POSITIONS, **loads), DAY))
    assert sorted((r["reference_no"], r["load_qty"] or 0, r["supervisor_code"]) for r in got) == [("1", 1, "S1"), ("1", 2, "S1"), ("1", 3, "S1"), ("2", 0, "S1")]
    assert {r["supervisor"] for r in rows(routes.van_load_status(build(**loads), DAY))} == {None}


def test_route_fields_from_positions_groups_and_lead_times(build):
    changed = dt.datetime(2025, 2, 1)
    raw = POSITIONS | {
        "group": ("Group_Id bigint, Instance string, Group_Name string, Active boolean, Modified_Date timestamp_ntz", [(70, "National", "City", True, changed)]),
        "route_type_lead_time": ("Route_Type_Group_Id bigint, Sales_Center_Id bigint, Instance string, Lead_Time int", [(70, 1, "National", 2)]),
        "role_master": ("Role_Id bigint, Instance string, Role_Code string", [(3, "National", "SELLER")]),
    }
    src = build(raw)
    (route,) = rows(routes.routes(src))
    assert (route["route_supervisor"], route["route_type"]) == ("Supervisor North", "City")
    (time,) = rows(routes.route_lead_times(src))
    assert (time["lead_time"], time["route_type"], time["modified_date"]) == (2, "City", changed)
    assert [r["role"] for r in rows(masters.user_access(src))] == ["SELLER"]
    bare = build()
    assert rows(routes.route_lead_times(bare))[0]["lead_time"] == 9
    assert rows(masters.user_access(bare))[0]["role"] == "3"


def test_product_edits_need_a_logged_activity(build):
    log = {"log_user_activity": (
        "User_Id bigint, Date timestamp_ntz, Log_User_Activity_Id bigint, Log_User_Activity_IP string, Activity_Code string, Module_Name string, Instance string",
        [(20, T + dt.timedelta(seconds=30), 1, "ip", "A", "Products", "National"), (20, T + dt.timedelta(minutes=1), 2, "ip", "A", "Products", "National"),
         (20, T, 3, "ip", "A", None, "National")],
    )}
    window = (DAY, DAY + dt.timedelta(days=1))
    (got,) = rows(audit_scopes.product_changes(build(log), window))
    assert (got["code"], got["editor_code"], got["log_user_activity_id"], got["module_name"]) == ("P100", "S2", 1, "Products")
    assert audit_scopes.product_changes(build(), window).count() == 0


def order(i, **more):
    return {**BASE, "Sales_Order_Header_Id": i, "Order_Number": f"O{i}", "Sales_Center_Id": 1, "Route_Id": 5, "User_Id": 10,
            "Retailer_Id": 30, "Date": T, "Delivery_Date": T + dt.timedelta(days=1), **more}


def line(i, **more):
    return {**BASE, "Sales_Order_Header_Id": i, "Product_Id": 100, "Uom_Id": 861, "Qty": 2, "Unit_Price": D(1), "Line_Value": D(2), **more}


def test_presale_orders_by_clause(build):
    early = T - dt.timedelta(days=5)
    src = build(
        sales_order_header=[
            order(1), order(2),  # order 2 has no lines
            order(3, User_Id=20),  # not a pre-sale seller
            order(4, Date=early),  # placed early, due since today
            order(5, Date=early, Delivery_Date=early),  # neither
            order(6, Delivery_Date=None),
        ],
        sales_order_detail=[line(1), line(1), *[line(i) for i in (3, 4, 5, 6)]],
    )
    got = rows(facts.presale_orders(src, DAY, DAY + dt.timedelta(days=1)))
    assert sorted((r["order_number"], r["product_code"], r["qty"]) for r in got) == [("O1", "P100", 2), ("O2", None, None), ("O4", "P100", 2)]


def test_one_order_may_hold_most_lines(build):
    src = build(sales_order_header=[order(1), order(2)], sales_order_detail=[line(1, Qty=q) for q in range(3000)] + [line(2)])
    assert facts.cost_centre_orders(src, DAY).count() == 3001


def test_cost_centre_orders_by_clause(build):
    other = {**ROUTES[0], "Route_Id": 6, "Cost_Center": "999"}
    src = build(
        route=[*ROUTES, other],
        sales_order_header=[order(1), order(2, Active=False), order(3, Date=T + dt.timedelta(days=1)), order(4, Route_Id=6), order(5)],
        sales_order_detail=[line(i) for i in (1, 2, 3, 4)],
    )
    got = {r["order_number"]: r for r in rows(facts.cost_centre_orders(src, DAY))}
    assert set(got) == {"O1", "O5"}
    assert (got["O1"]["tray"], got["O1"]["bag"], got["O1"]["retailer_code"]) == (2, 0, "R30")
    assert got["O5"]["product_code"] is None


def test_credit_balances_by_clause(build):
    def invoice(no, update, **more):
        return {**BASE, "Invoice_Header_No": no, "Sales_Center_Id": 1, "Route_Id": 5, "Retailer_Id": 30, "Invoice_Date": T, "Update_date": update,
                "Invoice_Amount": D(10), "Paid_Amount": D(1), "Pesito_Credit_Amount": D(2), "Pesito_Commission_Amount": D(3), "Balance_Amount": D(9), "Visit_Count": 1, **more}

    later = T + dt.timedelta(hours=1)
    src = build(retailer_due_payment=[
        invoice("A", None), invoice("A", T), invoice("A", later, Balance_Amount=D(7)),  # the newest counts
        invoice("B", T), invoice("B", later, Active=False),  # switched off
        invoice("C", T, Route_Id=99),  # unknown route
    ])
    (got,) = rows(facts.credit_balances(src, DAY))
    assert (got["invoice_no"], got["credit_balance"], got["paid_with_commission"], got["retailer_name"]) == ("#A", 5, 4, "Shop")

"""Assignments and scopes on random made-up tables, against nested loops."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from depotflow import loads
from depotflow.plans import assignments, field, scopes
from depotflow.sources import TableStore
from tests.helpers import bag
from tests.test_field import build

DAY = dt.date(2025, 3, 10)
AT = dt.datetime(2025, 3, 9, 9)
TENANTS = ("National", "Regional")


class Tables:
    """Random rows with few ids, so that links meet, miss and repeat."""

    def __init__(self, seed):
        self.rng = random.Random(seed)

    def rows(self, n, **columns):
        """``n`` dicts; a column is a list to choose from or a value to keep."""
        pick = lambda v: self.rng.choice(v) if isinstance(v, (list, tuple, range)) else v
        return [{k: pick(v) for k, v in ({"Instance": TENANTS, "Active": [True] * 8 + [False, None]} | columns).items()} for _ in range(n)]


def unique(rows, *key):
    return list({tuple(r[k] for k in key): r for r in rows}.values())


def as_tuples(schema, rows):
    names = [c.split()[0] for c in schema.split(", ")]
    return schema, [tuple(r.get(n) for n in names) for r in rows]


def matches(row, table, *keys, **renamed):
    """Rows of ``table`` in the same tenant with equal, non-NULL keys."""
    pairs = [(k, k) for k in (*keys, "Instance")] + list(renamed.items())
    return [r for r in table if all(row[a] is not None and row[a] == r[b] for a, b in pairs)]


def live(rows):
    return [r for r in rows if r["Active"]]


@pytest.mark.parametrize("seed", [1, 2])
def test_bill_discounts_reach_active_children(build, seed):
    t = Tables(seed)
    ids = range(5)
    lists = [r | {"Lov_Code": t.rng.choice(["BILL", "LINE"])} for r in t.rows(20, Lov_Id=ids, Lov_Parent_Id=range(3), Lov_Type="X", Lov_name="x")]
    skus = unique(t.rows(40, Product_Id=ids, Product_Level_Id=[5, 5, 4], Product_Code="p"), "Product_Id", "Instance")
    shops = unique(t.rows(40, Retailer_Id=ids, Retailer_Code="r"), "Retailer_Id", "Instance")
    heads = unique(t.rows(40, Record_Id=ids, Level_Id=range(3), Discount_Code=["A", "B", "C"]), "Record_Id", "Instance")
    lines = t.rows(40, Discount_Header_Id=ids, Product_Id=ids, Effective_From=[dt.datetime(y, 5, 1) for y in (2015, 2016, 2021, 2022, 2024)])
    mapped = t.rows(60, Discount_Header_Id=ids, Channel_Id=ids, District_Id=ids, Retailer_Id=range(7), Modified_Date=AT)
    channels = t.rows(15, Lov_Id=1, Lov_Parent_Id=ids, Lov_Code=["c1", "c2", "c3"])
    places = t.rows(15, Location_Id=1, Location_Parent_Id=ids, Location_Code=["l1", "l2", "l3"])
    src = build({
        "discount_header": as_tuples(scopes.DISCOUNT, heads), "discount_details": as_tuples(scopes.DISCOUNT_LINE, lines),
        "discount_apply_mapping": as_tuples(scopes.DISCOUNT_MAPPING, mapped), "channel_master": as_tuples(scopes.CHANNEL, channels),
        "location": as_tuples(scopes.LOCATION, places),
    }, list_value=[r for r in lists if r["Active"] is not None], product=[r | {"Active": bool(r["Active"])} for r in skus],
        retailer=[r | {"Active": bool(r["Active"])} for r in shops])
    want = set()
    for m in live(mapped):
        for d in matches(m, live(heads), Discount_Header_Id="Record_Id"):
            bill = any(c["Lov_Code"] == "BILL" for c in matches(d, live(lists), Level_Id="Lov_Parent_Id"))
            current = [x for x in matches(d, live(lines), Record_Id="Discount_Header_Id") if x["Effective_From"].year not in range(2016, 2022)]
            sold = any(p["Product_Level_Id"] == 5 for x in current for p in matches(x, live(skus), "Product_Id"))
            if bill and sold and matches(m, live(shops), "Retailer_Id"):
                reached = product(matches(m, live(channels), Channel_Id="Lov_Parent_Id"), matches(m, live(places), District_Id="Location_Parent_Id"))
                want |= {(d["Discount_Code"], c["Lov_Code"], p["Location_Code"], m["Instance"], AT) for c, p in reached}
    assert bag(scopes.bill_discount_scope(src).collect()) == bag(want) and want


def test_tagging_combines_all_members_of_a_group(build):
    t = Tables(3)
    groups = unique(t.rows(30, Group_Id=range(12), Group_Header_Id=[3, 4, 4, 5], Group_Type_Id=[0, 0, 0, 1], Group_Name="n"), "Group_Id", "Instance")
    groups = [g | {"Group_Code": f"{g['Group_Id']}{g['Instance']}"} for g in groups]
    big = next(g for g in live(groups) if g["Group_Header_Id"] < 5 and g["Group_Type_Id"] == 0)
    heads = [{"Group_Header_Id": h, "Group_Header_Type_Id": h + 50, "Instance": i} for h in (3, 4) for i in TENANTS]
    skus = [{"Product_Id": p, "Product_Level_Id": 5, "Product_Code": f"p{p}", "Full_Description": "d", "Instance": i, "Active": True} for p in range(40) for i in TENANTS]
    lists = [{"Lov_Id": 53, "Lov_Code": "T3", "Lov_Type": "PRODUCT_TAGGING", "Lov_name": "x", "Instance": i, "Active": True} for i in TENANTS]
    lists += [{"Lov_Id": s, "Lov_Code": f"s{s}", "Lov_Type": "RETAILER_SEGMENT_TYPE", "Lov_name": "x", "Instance": i, "Active": s != 2} for s in range(4) for i in TENANTS]
    tagged = t.rows(25, Group_Id=range(12), Product_Id=range(45), Product_Level_Id=[5, 5, 4])
    tagged += [{"Group_Id": big["Group_Id"], "Instance": big["Instance"], "Product_Id": p, "Product_Level_Id": 5} for p in range(40)]
    mapped = t.rows(40, Group_Id=range(12), Channel_Type_Id=[6647, 6575, 6646, 6574, 1], Channel_Id=range(5))
    mapped += [{"Group_Id": big["Group_Id"], "Instance": big["Instance"], "Channel_Type_Id": k, "Channel_Id": c} for k in (6647, 6646) for c in range(4)]
    places = [{"Location_Id": c, "Location_Code": f"l{c}", "Instance": i} for c in range(4) for i in TENANTS]
    src = build({
        "group": as_tuples(scopes.GROUP, groups), "group_header": as_tuples(scopes.GROUP_HEADER, heads),
        "product_group_mapping": as_tuples(scopes.GROUP_PRODUCT, tagged), "group_channel_mapping": as_tuples(scopes.GROUP_CHANNEL, mapped),
        "location": as_tuples(scopes.LOCATION, places),
    }, list_value=lists, product=skus)
    first = lambda found, column: found[0][column] if found else None
    want = []
    for g in live(groups):
        if g["Group_Type_Id"] == 0 and g["Group_Header_Id"] in (3, 4):
            products = [first(matches(x, skus, "Product_Id", "Product_Level_Id"), "Product_Code") for x in matches(g, tagged, "Group_Id")]
            kinds = lambda *types: [m for m in matches(g, mapped, "Group_Id") if m["Channel_Type_Id"] in types]
            locations = [first(matches(m, places, Channel_Id="Location_Id"), "Location_Code") for m in kinds(6647, 6575)]
            segments = [first([c for c in matches(m, live(lists), Channel_Id="Lov_Id") if c["Lov_Type"] != "PRODUCT_TAGGING"], "Lov_Code") for m in kinds(6646, 6574)]
            kind = "T3" if g["Group_Header_Id"] == 3 else None
            want += [(g["Group_Code"], p, a, s, kind) for p, a, s in product(products or [None], locations or [None], segments or [None])]
    got = scopes.segment_sku_tags(src).select("group_code", "product_code", "location", "segment", "tagging_type").collect()
    assert bag(got) == bag(want) and len(want) > 600


def organisation(t):
    """Users, routes, positions and who holds them."""
    ids = range(8)
    centres = unique(t.rows(40, Sales_Center_Id=range(4), Legal_Enitity_Id=[1, 2, 3]), "Sales_Center_Id", "Instance")
    routes = unique(t.rows(90, Route_Id=ids, Sales_Center_Id=range(4), Group_Id=range(3), Route_Name="n", Cost_Center="561"), "Route_Id", "Instance")
    users = unique(t.rows(60, User_Id=ids, Sales_Center_Id=range(4), User_Type_Id=[909, 911, 911], User_Position_Level_Id=[7, 7, 8],
                          First_Name=["Ana", "Eva", None], Middle_Name="M", Last_Name="L"), "User_Id", "Instance")
    for table, key in ((centres, "Sales_Center"), (routes, "Route"), (users, "User")):
        for r in table:
            r |= {f"{key}_Code": f"{r[f'{key}_Id']}{r['Instance'][0]}", "Active": bool(r["Active"])}
    sellers = [r | {"Active": bool(r["Active"])} for r in t.rows(70, Seller_Id=ids, Route_Id=ids, Sales_Center_Id=range(4))]
    positions = unique(t.rows(50, Position_Id=ids, Parent_Id=[0, 1, 2, 3, None], Position_Name=["P", "Q"]), "Position_Id", "Instance")
    holders = unique(t.rows(50, Position_Id=ids, User_Id=ids, Created_Date=AT, Update_Date=AT), "Position_Id", "User_Id", "Instance")
    return centres, routes, users, sellers, positions, holders


def test_delivery_routes_beside_presale_routes(build):
    t = Tables(5)
    centres, routes, users, sellers, _, _ = organisation(t)
    shops = unique([r | {"Active": True} for r in t.rows(20, Retailer_Id=range(10), Retailer_Code=["r1", "r2", "r3", "r4", "r5"])], "Retailer_Id", "Instance")
    served = t.rows(60, Route_Id=range(9), Retailer_Id=range(11), Sales_Center_Id=range(5))
    src = build({"route_retailer_mapping": as_tuples(assignments.SHOP_ROUTE, served)}, sales_center=centres, route=routes,
                app_user=users, user_route_mapping=sellers, retailer=shops)
    first = lambda found, column: found[0][column] if found else None
    base = []
    for m in live(served):
        place, route = matches(m, centres, "Sales_Center_Id"), matches(m, live(routes), "Route_Id")
        for s in matches(m, live(sellers), "Route_Id"):
            for u in matches(s, live(users), Seller_Id="User_Id"):
                base.append((first(matches(m, shops, "Retailer_Id"), "Retailer_Code"), first(place, "Sales_Center_Code"), first(route, "Route_Code"),
                             first(route, "Route_Name"), u["User_Type_Id"], first(place, "Legal_Enitity_Id")))
    side = lambda row, entity: [b[1:] for b in base if b[4] == 909 and b[5] == entity and b[0] == row[0] is not None] or [(None,) * 5]
    want = [row + one + two for row in base if row[4] == 911 for one in side(row, 1) for two in side(row, 2)]
    assert bag(assignments.retailer_route_comparison(src).collect()) == bag(want) and len(want) > 20


def busiest_share(df):
    """Share of the rows that one task makes."""
    made = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(made) / sum(made)


def test_one_shops_combinations_are_made_by_many_tasks(build):
    """A made-up shop on 40 pre-sale and 20 delivery routes of either entity."""
    live_row = {"Instance": "National", "Active": True}
    numbers = range(80)
    src = build(
        {"route_retailer_mapping": as_tuples(assignments.SHOP_ROUTE, [live_row | {"Route_Id": n, "Retailer_Id": 1, "Sales_Center_Id": 1 + n % 2} for n in numbers])},
        sales_center=[live_row | {"Sales_Center_Id": c, "Sales_Center_Code": f"c{c}", "Legal_Enitity_Id": c} for c in (1, 2)],
        route=[live_row | {"Route_Id": n, "Route_Code": f"r{n}", "Route_Name": "n"} for n in numbers],
        app_user=[live_row | {"User_Id": n, "User_Type_Id": 911 if n < 40 else 909} for n in numbers],
        user_route_mapping=[live_row | {"Seller_Id": n, "Route_Id": n} for n in numbers],
        retailer=[live_row | {"Retailer_Id": 1, "Retailer_Code": "s1"}],
    )
    rows = assignments.retailer_route_comparison(src)
    assert rows.count() == 40 * 20 * 20
    assert busiest_share(rows) < 0.5


def test_one_groups_tags_are_made_in_order_by_many_tasks(build):
    """A made-up group of 60 products, 12 locations and 2 segments."""
    here = {"Instance": "National", "Active": True}
    group = here | {"Group_Id": 1}
    channels = [(6647, c) for c in range(12)] + [(6646, s) for s in range(2)]
    src = build({
        "group": as_tuples(scopes.GROUP, [group | {"Group_Header_Id": 3, "Group_Type_Id": 0, "Group_Code": "g"}]),
        "product_group_mapping": as_tuples(scopes.GROUP_PRODUCT, [group | {"Product_Id": p, "Product_Level_Id": 5} for p in range(60)]),
        "group_channel_mapping": as_tuples(scopes.GROUP_CHANNEL, [group | {"Channel_Type_Id": k, "Channel_Id": c} for k, c in channels]),
        "location": as_tuples(scopes.LOCATION, [here | {"Location_Id": c, "Location_Code": f"l{c:02}"} for c in range(12)]),
    }, product=[here | {"Product_Id": p, "Product_Level_Id": 5, "Product_Code": f"p{p:02}"} for p in range(60)])
    tags = scopes.segment_sku_tags(src)
    found = [(r.product_code, r.location) for r in tags.collect()]
    assert found == sorted(found) and len(found) == 60 * 12 * 2
    assert busiest_share(tags) < 0.5


def test_supervisor_routes_walk_down_the_positions(build):
    t = Tables(6)
    centres, routes, users, sellers, positions, holders = organisation(t)
    staff = unique(t.rows(50, Own_Route_Id=range(8), First_Name=["Ida", None], Last_Name="S", Mother_Name="T"), "Own_Route_Id", "Instance")
    staff = [r | {"Employee_Code": f"E{r['Own_Route_Id']}"} for r in staff]
    groups = [{"Group_Id": g, "Instance": i} for g in (0, 1) for i in TENANTS]
    src = build({
        "position": as_tuples(assignments.POSITION, positions), "position_user_mapping": as_tuples(assignments.HOLDER, holders),
        "employee_master": as_tuples(assignments.EMPLOYEE, staff), "group": as_tuples(assignments.GROUP, groups),
    }, sales_center=centres, route=routes, app_user=users, user_route_mapping=sellers)
    want = set()
    for boss in live(users):
        if boss["User_Position_Level_Id"] != 7 or not matches(boss, centres, "Sales_Center_Id"):
            continue
        below = [(p, h) for own in matches(boss, holders, "User_Id") for p in matches(own, positions, Position_Id="Parent_Id") for h in matches(p, holders, "Position_Id")]
        for place, holder in below:
            for s in matches(holder, sellers, User_Id="Seller_Id"):
                for r in matches(s, routes, "Route_Id", "Sales_Center_Id"):
                    for e in matches(s, live(staff), Seller_Id="Own_Route_Id"):
                        if matches(r, groups, "Group_Id"):
                            name = f"{boss['First_Name']} M L" if boss["First_Name"] else None
                            want.add((boss["User_Code"], name, place["Position_Name"], e["Employee_Code"], r["Route_Code"], boss["Instance"]))
    got = assignments.supervisor_routes(src).select("supervisor_code", "supervisor_name", "position_name", "seller_code", "route_code", "instance")
    assert bag(got.distinct().collect()) == bag(want) and len(want) > 5


def test_visit_plans(build):
    t = Tables(7)
    centres, routes, users, sellers, positions, holders = organisation(t)
    shops = unique([r | {"Active": bool(r["Active"]), "Retailer_Code": "r"} for r in t.rows(20, Retailer_Id=range(8))], "Retailer_Id", "Instance")
    codes = ["MON-THU wk1wk3", "SUN", None, "mon", "WK2 ???", ""]
    plans = [r | {"Retailer_User_Mapping_Id": i} for i, r in enumerate(t.rows(150, User_Position_Id=range(8), Retailer_Id=range(8), Sales_Center_Id=range(4), Visit_Plan=codes, Sequence=1))]
    src = build({
        "position": as_tuples(assignments.POSITION, positions), "position_user_mapping": as_tuples(assignments.HOLDER, holders),
        "retailer_user_mapping": as_tuples(assignments.VISIT_PLAN, plans),
    }, sales_center=centres, route=routes, app_user=users, user_route_mapping=sellers, retailer=shops)
    want = []
    for p in live(plans):
        if not (matches(p, live(positions), User_Position_Id="Position_Id") and matches(p, live(centres), "Sales_Center_Id") and matches(p, live(shops), "Retailer_Id")):
            continue
        flags = {"MON-THU wk1wk3": (1, 0, 0, 1, 0, 0, 0, 1, 0, 1, 0), "SUN": (0,) * 6 + (1,) + (0,) * 4}.get(p["Visit_Plan"], (0,) * 11)
        for h in matches(p, live(holders), User_Position_Id="Position_Id"):
            for u in matches(h, live(users), "User_Id"):
                on = {(s["Route_Id"], s["Sales_Center_Id"]): s for s in matches(u, live(sellers), User_Id="Seller_Id")}
                want += [(p["Retailer_User_Mapping_Id"], r["Route_Code"], *flags) for s in on.values() for r in matches(s, live(routes), "Route_Id", "Sales_Center_Id")]
    flags = ["mon", "tue", "wed", "thu", "fri", "sat", "sun", "wk1", "wk2", "wk3", "wk4"]
    assert bag(assignments.visit_plans(src).select("mapping_id", "route_code", *flags).collect()) == bag(want) and len(want) > 20


def test_distributor_users_match_positions_written_as_text(build):
    base = {"Instance": "National", "Active": True}
    user = lambda i, text, **more: base | {"User_Id": i, "User_Code": f"u{i}", "Contact_Person_Id": i, "Flex_2": text} | more
    users = [user(1, "604"), user(2, " 604"), user(3, "six"), user(4, None), user(5, "605"), user(6, "604", Active=False), user(7, "604", User_Code=None)]
    lists = [base | {"Lov_Id": 604, "Lov_Code": "SE", "Lov_Type": "META4_POSITION", "Lov_name": "Seller"}]
    lists += [base | {"Lov_Id": 605, "Lov_Code": "OLD", "Lov_Type": "META4_POSITION", "Lov_name": "Old", "Active": False}]
    people = [base | {"Contact_Person_Id": i, "Sales_Center_Id": 1, "Role_Id": 3, "First_Name": "Ana"} for i in (1, 1, 2, 3, 4, 5, 6, 7, 8)]
    schema = "User_Id bigint, User_Code string, Flex_2 string, Contact_Person_Id bigint, Instance string, Active boolean"
    raw = {"contact_person_detail": as_tuples(assignments.CONTACT, people), "role_master": (assignments.ROLE, [(3, "ADM", "National")])}
    src = build(raw, list_value=lists)
    src = type(src)(src.spark, src.root, tables={"app_user": src.spark.createDataFrame(as_tuples(schema, users)[1], schema)})
    (got,) = assignments.distributor_users(src).collect()
    assert (got.user_code, got.job_position, got.role, got.sales_center_code) == ("u1", "SE", "ADM", "021")
    assert assignments.distributor_users(build()).isEmpty()


def test_unclosed_route_days_and_recent_settlements(build, spark, tmp_path):
    day = lambda d, h=12: dt.datetime(2025, 3, d, h)
    visit = lambda d, out: (7, 1, 5, 30, day(d), day(d), out, None, None, "National")
    raw = {
        "retailer_visit_header": (field.VISIT, [visit(5, day(5)), visit(5, day(5, 13)), visit(6, day(6)), visit(7, day(7)), visit(8, None), visit(9, day(10, 1))]),
        "trip": (field.TRIP + ", Trip_End timestamp_ntz", [
            (i, i, 1, 5, "C", day(d), day(d), "National", True, end)
            for i, (d, end) in enumerate([(5, day(5, 18)), (6, day(7, 1)), (8, None), (9, day(10, 2))])
        ]),
    }
    src = build(raw)
    # a trip of the 6th ended a day late; the 8th has an open trip
    assert {r.visit_date.day for r in field.unclosed_route_days(src, DAY).collect()} == {6, 8}
    store = TableStore(spark, str(tmp_path / "store"))
    context = loads.RunContext.for_day(DAY)
    loads.DAILY_FACTS["trip_settlements"](src, store, context)
    old = store.read("trip_settlements").limit(1).selectExpr("* EXCEPT (created_on)", "DATE'2025-01-02' AS created_on")
    store.replace_slices(spark.createDataFrame(old.collect(), old.schema), "trip_settlements", "created_on")
    assert loads.load_trip_settlements_recent(src, store, context).rows == 4 < store.read("trip_settlements").count()
    order = list(loads.DAILY_FACTS)
    assert order.index("trip_settlements") < order.index("trip_settlements_recent")

"""Prices, promotions, discounts, proposals, targets and shop terms on random made-up
tables, against nested loops."""

import datetime as dt
from decimal import Decimal as D
from itertools import product

import pytest

from depotflow.plans import discounts, offer_changes, prices, promotions, targets, terms
from tests.helpers import bag
from tests.test_assignments import TENANTS, Tables, as_tuples, live, matches, unique
from tests.test_field import build

DAY = dt.date(2025, 3, 10)
AT = dt.datetime(2025, 3, 10)
ENDS = [None, AT - dt.timedelta(seconds=1), AT, AT + dt.timedelta(days=9)]


def flagged(rows):
    """Rows for tables whose flag is never NULL."""
    return [r | {"Active": bool(r["Active"])} for r in rows]


def running(rows):
    return [r for r in rows if r["Effective_To"] and r["Effective_To"] >= AT]


def found(rows, column):
    """The column's values, or one NULL where a left join finds nothing."""
    return [r[column] for r in rows] or [None]


def levels():
    return [{"Product_Level_Id": n, "Level_Code": c, "Level_Name": c.lower(), "Instance": i, "Active": n != 4} for n, c in ((5, "SKU"), (4, "LINE"), (3, "SEG")) for i in TENANTS]


def channels_and_places(t):
    channels = t.rows(12, Lov_Id=range(4), Lov_Type=["FORMAT_CHANNEL_TYPE"] * 3 + ["OTHER"], Lov_Code=["c1", "c2"], Lov_name="c")
    places = unique(t.rows(12, Location_Id=range(2, 6), Location_Code=["l1", "l2"], Location_Name="l"), "Location_Id", "Instance")
    return channels, places


def format_channels(rows):
    return [c for c in rows if c["Lov_Type"] == "FORMAT_CHANNEL_TYPE"]


@pytest.mark.parametrize("seed", [1, 2])
def test_promotions(build, seed):
    t, ids = Tables(seed), range(7)
    heads = unique(t.rows(30, Scheme_Id=ids, Scheme_Code=["A", "B", "C", "D"], Effective_To=ENDS), "Scheme_Id", "Instance")
    mapped = t.rows(90, Scheme_Id=ids, Apply_Master_Id=range(9), Is_Retailer_Included=[True, False, None])
    channels, places = channels_and_places(t)
    shops = flagged(unique(t.rows(20, Retailer_Id=range(4, 9), Retailer_Code=["r1", "r2", "r3"]), "Retailer_Id", "Instance"))
    skus = flagged(unique(t.rows(20, Product_Id=ids, Product_Level_Id=[5, 5, 4], Product_Code=["p1", "p2", "p3"]), "Product_Id", "Instance"))
    sold = t.rows(60, Scheme_Id=ids, Product_Id=range(9))
    slabs = unique(t.rows(40, Scheme_Slab_Id=range(12), Scheme_Id=ids), "Scheme_Slab_Id", "Instance")
    bought, free = (t.rows(50, Scheme_Slab_Id=range(12), From_Qty=[D(1), D(2), D(3)]) for _ in range(2))
    src = build({
        "scheme": as_tuples(promotions.PROMOTION, heads), "scheme_apply_mapping": as_tuples(promotions.APPLIED, mapped),
        "channel_master": as_tuples(prices.CHANNEL, channels), "location": as_tuples(prices.PLACE, places), "product_level": as_tuples(prices.LEVEL, levels()),
        "scheme_product": as_tuples(promotions.PROMOTED_PRODUCT, sold), "scheme_slab": as_tuples(promotions.SLAB, slabs),
        "scheme_slab_target": as_tuples(promotions.SLAB_QUANTITY, bought), "scheme_free_product": as_tuples(promotions.SLAB_QUANTITY, free),
    }, retailer=shops, product=skus)
    reach = lambda targets, key: {
        (s["Scheme_Code"], x, s["Instance"])
        for s in running(heads) for m in matches(s, mapped, "Scheme_Id", "Active") for x in [c.get("Lov_Code") or c.get("Location_Code") for c in matches(m, targets, "Active", Apply_Master_Id=key)]}
    want = reach(format_channels(channels), "Lov_Id")
    got = promotions.promo_channels(src, DAY).select("promotion_code", "format_channel_code", "instance", "effective_to").collect()
    assert {tuple(r)[:3] for r in got} == want and want and len(got) == len(set(got))
    on_channel = {code for code, *_ in want}
    want = {x for x in reach(places, "Location_Id") if x[0] in on_channel}
    assert {tuple(r) for r in promotions.promo_locations(src, DAY).select("promotion_code", "location_code", "instance").collect()} == want and want

    want = {(s["Scheme_Code"], code, str(bool(m["Is_Retailer_Included"])), s["Effective_To"], s["Instance"])
            for m in live(mapped) for s in matches(m, live(running(heads)), "Scheme_Id") for code in found(matches(m, shops, Apply_Master_Id="Retailer_Id"), "Retailer_Code")}
    got = promotions.promo_retailers(src, DAY).select("promotion_code", "retailer_code", "included", "effective_to", "instance").collect()
    assert bag(got) == bag(want) and want

    want = set()
    for s in running(heads):
        codes = [found([p for p in matches(x, live(skus), "Product_Id", "Active") if p["Product_Level_Id"] == 5], "Product_Code")[0] for x in matches(s, sold, "Scheme_Id", "Active")]
        quantities = [q for b in matches(s, live(slabs), "Scheme_Id", "Active") for q in product(*(found(matches(b, x, "Scheme_Slab_Id", "Active"), "From_Qty") for x in (bought, free)))]
        want |= {(s["Scheme_Id"], s["Instance"], code, *q) for code, q in product(codes or [None], quantities or [(None, None)])}
    got = promotions.promotions(src, DAY).select("promotion_id", "instance", "product_code", "buy_quantity", "free_quantity").collect()
    assert bag(got) == bag(want) and any(None not in w for w in want)


@pytest.mark.parametrize("seed", [1, 2])
def test_discounts(build, seed):
    t, ids = Tables(seed), range(6)
    heads = unique(t.rows(30, Record_Id=ids, Discount_Code=["A", "B", "C"], Discount_Type_Id=range(3)), "Record_Id", "Instance")
    kinds = [{"Lov_Id": n, "Lov_Code": f"k{n}", "Lov_Type": "DISCOUNT_TYPE", "Lov_name": "k", "Instance": i, "Active": n > 0} for n in range(2) for i in TENANTS]
    lines = t.rows(30, Discount_Header_Id=ids, Product_Id=range(8), Min_Discount_Value=[D(1), D(2)], Effective_To=ENDS)
    mapped = t.rows(60, Discount_Header_Id=ids, Retailer_Id=range(6), District_Id=range(6), Channel_Id=range(4))
    channels, places = channels_and_places(t)
    shops = flagged(unique(t.rows(20, Retailer_Id=range(5), Retailer_Code=["r1", "r2", "r3"]), "Retailer_Id", "Instance"))
    skus = flagged(unique(t.rows(20, Product_Id=ids, Product_Level_Id=[5, 4, 3], Product_Code=["p1", "p2", "p3"]), "Product_Id", "Instance"))
    src = build({
        "discount_header": as_tuples(discounts.DISCOUNT, heads), "discount_details": as_tuples(discounts.LINE, lines),
        "discount_apply_mapping": as_tuples(discounts.MAPPING, mapped), "channel_master": as_tuples(prices.CHANNEL, channels),
        "location": as_tuples(prices.PLACE, places), "product_level": as_tuples(prices.LEVEL, levels()),
    }, retailer=shops, product=skus, list_value=kinds)
    sold, at_shops, at_places = set(), set(), set()
    for d in live(heads):
        kind = found(matches(d, live(kinds), Discount_Type_Id="Lov_Id"), "Lov_Code")[0]
        own = matches(d, live(mapped), Record_Id="Discount_Header_Id")
        formats = [c["Lov_Code"] for m in matches(d, mapped, Record_Id="Discount_Header_Id") for c in matches(m, format_channels(channels), "Active", Channel_Id="Lov_Id")]
        for x in matches(d, live(running(lines)), Record_Id="Discount_Header_Id"):
            key = (d["Discount_Code"], kind, x["Effective_To"], d["Instance"])
            goods = matches(x, live(skus), "Product_Id")
            sold.add((*key, found(goods, "Product_Code")[0], found([v for p in goods for v in matches(p, live(levels()), "Product_Level_Id")], "Level_Code")[0], x["Min_Discount_Value"]))
            at_shops |= {(*key, found(matches(m, live(shops), "Retailer_Id"), "Retailer_Code")[0]) for m in own} or {(*key, None)}
            at_places |= {(*key, p["Location_Code"], f) for m in own for p in matches(m, live(places), District_Id="Location_Id") for f in formats or [None]}
    key = ["discount_code", "discount_type", "effective_to", "instance"]
    assert bag(discounts.discounts(src, DAY).select(*key, "product_code", "level_code", "discount").collect()) == bag(sold) and sold
    assert bag(discounts.discount_retailers(src, DAY).select(*key, "retailer_code").distinct().collect()) == bag(at_shops) and at_shops
    assert bag(discounts.discount_channel_locations(src, DAY).select(*key, "location_code", "format_channel_code").collect()) == bag(at_places) and at_places


@pytest.mark.parametrize("seed", [1, 2])
def test_prices_and_taxes(build, seed):
    t, ids = Tables(seed), range(6)
    groups = unique(t.rows(30, Group_Id=ids, Group_Type_Id=[820, 820, 1], Group_Code=["Default", "G1", "G2", "G3"], Group_Name="g"), "Group_Id", "Instance")
    priced = t.rows(120, Product_Id=ids, Group_Id=ids, Product_Uom_Id=[860, 860, 861], Price=[D(5), D(6), None], Effective_To=[None, None, AT])
    skus = flagged(unique(t.rows(20, Product_Id=ids, Product_Level_Id=[5, 4, 2], Product_Code=["p1", "p2", "p3"]), "Product_Id", "Instance"))
    channels, places = channels_and_places(t)
    channels = unique(channels, "Lov_Id", "Instance")
    mapped = [m | {"Price_Apply_Mapping_Id": n} for n, m in enumerate(t.rows(40, Price_Group_Id=ids, Apply_Location_Id=[None, 2, 3, 9], Apply_Channel_Id=range(4)))]
    taxed = t.rows(40, Tax_Group_Header_Id=range(3), Tax_Apply_Header_Id=range(4), Product_Id=ids)
    taxes = [{"Tax_Group_Header_Id": n, "Tax_Group_Header_Name": f"t{n}", "Instance": i} for n in range(2) for i in TENANTS]
    valid = [{"Tax_Apply_Header_Id": n, "Tax_Apply_Location_Id": n + 1, "Effective_To": AT, "Instance": i} for n in range(3) for i in TENANTS]
    src = build({
        "group": as_tuples(prices.PRICE_GROUP, groups), "price_master": as_tuples(prices.PRICE, priced), "price_apply_mapping": as_tuples(prices.PRICE_MAPPING, mapped),
        "channel_master": as_tuples(prices.CHANNEL, channels), "location": as_tuples(prices.PLACE, places), "product_level": as_tuples(prices.LEVEL, levels()),
        "tax_apply_detail": as_tuples(prices.TAX_LINE, taxed), "tax_group_header": as_tuples(prices.TAX_GROUP, taxes), "tax_apply_header": as_tuples(prices.TAX_VALIDITY, valid),
    }, product=skus)
    want = [(g["Group_Code"], p["Product_Code"], x["Price"], x["Instance"])
            for x in live(priced) if x["Price"] and not x["Effective_To"] and x["Product_Uom_Id"] == 860
            for g in matches(x, live(groups), "Group_Id") if g["Group_Type_Id"] == 820 and g["Group_Code"] != "Default" for p in matches(x, live(skus), "Product_Id")]
    assert bag(prices.price_lists(src).select("price_group", "product_code", "piece_price", "instance").collect()) == bag(want) and want
    want = [(m["Price_Apply_Mapping_Id"], g["Group_Code"], found(matches(m, places, Apply_Location_Id="Location_Id"), "Location_Code")[0] or "ALL", c["Lov_Code"])
            for m in live(mapped) for g in matches(m, groups, Price_Group_Id="Group_Id") if g["Group_Type_Id"] == 820
            for c in matches(m, live(format_channels(channels)), Apply_Channel_Id="Lov_Id")]
    got = prices.price_scope(src).select("mapping_id", "price_group", "location_code", "format_channel_code").collect()
    assert bag(got) == bag(want) and want and [r[0] for r in got] == sorted(r[0] for r in got)
    want = set()
    for x in live(taxed):
        for h, p in product(matches(x, taxes, "Tax_Group_Header_Id"), matches(x, skus, "Product_Id")):
            until = matches(x, valid, "Tax_Apply_Header_Id")
            where = [c for v in until for c in matches(v, places, Tax_Apply_Location_Id="Location_Id")]
            want |= {(h["Tax_Group_Header_Name"], p["Product_Code"], v["Level_Name"], found(where, "Location_Name")[0], found(until, "Effective_To")[0], x["Instance"])
                     for v in matches(p, levels(), "Product_Level_Id")}
    got = prices.product_taxes(src).select("tax_group", "product_code", "product_level", "location_name", "effective_to", "instance").collect()
    assert bag(got) == bag(want) and want


def test_proposals_and_targets(build):
    n = "National"
    asked = lambda key, status="S", at=AT, user=10: (key, 1, user, AT, at, AT, f"ref{key}", status, n)
    line = lambda key, item, quantity: (key, item, quantity, 12, n)
    paid = lambda item, price, group=1, unit=860: {"Product_Id": item, "Group_Id": group, "Product_Uom_Id": unit, "Price": D(price), "Instance": n}
    late = AT + dt.timedelta(hours=23, minutes=59)
    tomorrow = AT + dt.timedelta(days=1)
    goal = lambda key, head, at=AT: (key, head, D(9), at, n, True, 1, 2, AT)
    indicators = [{"Lov_Id": 1400, "Lov_Code": code, "Lov_Type": "TARGET_PARAMETERS", "Lov_name": "k", "Instance": n, "Active": on} for code, on in (("KPI", True), ("OLD", False))]
    src = build({
        "van_stock_proposal_header": (targets.PROPOSAL, [asked(1), asked(2, "A", late), asked(3, at=tomorrow), asked(4, user=20), asked(5)]),
        "van_stock_proposal_detail": (targets.PROPOSAL_LINE, [line(1, 100, 2), line(1, 101, 1), line(2, 100, None), line(3, 100, 1), line(4, 100, 1)]),
        "product_level": as_tuples(prices.LEVEL, levels()),
        "price_master": as_tuples(prices.PRICE, [paid(100, "1.005"), paid(100, "2.3333"), paid(100, "9", 2), paid(100, "9", 1, 861)]),
        "target_header": (targets.TARGET, [(1, 5, 1400, n, True, AT), (2, 99, 1400, n, False, AT), (3, 5, 7, n, None, AT)]),
        "target_detail": (targets.TARGET_LINE, [goal(1, 1), goal(2, 2, late), goal(3, 3), goal(4, 8), goal(5, 1, tomorrow)]),
    }, list_value=indicators)
    columns = ["reference_no", "product_code", "pieces", "unit", "base_price", "value"]
    # Each base price counts, past ones too; seller 20 has no route.
    assert bag(targets.proposals_submitted(src, DAY).select(*columns).collect()) == bag([
        ("ref1", "P100", 24, "PIECE", D("1.01"), D("24.12")), ("ref1", "P100", 24, "PIECE", D("2.33"), D("56")),
        ("ref1", None, 12, None, None, None), ("ref5", None, None, None, None, None)])
    assert {r.pieces for r in targets.proposals_approved(src, DAY).collect()} == {None}
    got = targets.daily_targets(src, DAY).select("target_id", "centre_code", "route_code", "indicator").collect()
    assert bag(got) == bag([(1, "021", "0005", "KPI"), (2, None, None, "OLD"), (3, "021", "0005", None), (4, None, None, None)])
    bare = build()
    assert all(plan(bare, DAY).isEmpty() for plan in (targets.proposals_submitted, targets.proposals_approved, targets.daily_targets))


def test_retailer_terms(build):
    n = "National"
    term = lambda shop, centre=1, credit=7, active=True: (shop, centre, credit, 1, 2, 3, n, active)
    shop = lambda key, active=True: {"Instance": n, "Active": active, "Created_Date": AT, "Retailer_Id": key, "Retailer_Code": f"R{key}", "Zip_Code": 50, "Format_Channel_Id": 4}
    centre = lambda key, active=True: {"Instance": n, "Active": active, "Sales_Center_Id": key, "Sales_Center_Code": f"02{key}", "Legal_Enitity_Id": 9}
    kinds = [{"Lov_Id": k, "Lov_Code": c, "Lov_Type": c, "Lov_name": c, "Instance": n, "Active": True} for k, c in ((1, "RETAILER_TYPE"), (2, "ONSITE_VENDOR"), (2, "RETAILER_TYPE"))]
    src = build({
        "retailer_distributor_mapping": (terms.TERMS, [term(1), term(1), term(1, 2, None), term(2, active=None), term(3), term(4, 3), term(5)]),
        "price_apply_mapping": (prices.PRICE_MAPPING, [(50, 60, None, None, n, True, AT, AT)]), "group": (prices.PRICE_GROUP, [(60, 820, "PG", "g", n, True)]),
        "legal_entity": (terms.LEGAL_ENTITY, [(9, "ORG", n), (9, "OTHER", "Regional")]),
    }, retailer=[shop(1), shop(2), shop(3, False), shop(4), shop(5) | {"Zip_Code": None}], sales_center=[centre(1), centre(2), centre(3, False)], list_value=kinds)
    got = terms.retailer_terms(src).select("centre_code", "retailer_code", "credit_period", "retailer_type", "invoicing_provider", "segment", "price_group", "organisation").collect()
    known = ("RETAILER_TYPE", "ONSITE_VENDOR", None)
    assert [tuple(r) for r in got] == [("021", "R1", 7, *known, "PG", "ORG"), ("021", "R5", 7, *known, None, "ORG"), ("022", "R1", 0, *known, "PG", "ORG")]


def test_offer_changes(build):
    n, window = "National", (DAY, DAY + dt.timedelta(days=1))
    ended, later = AT - dt.timedelta(days=1), AT + dt.timedelta(days=5)
    stamp = lambda at=AT: (AT, 20, at, 21)
    promo = lambda key, until=later, active=True, at=AT: (key, f"S{key}", f"s{key}", "Q", AT, until, n, active, *stamp(at))
    src = build({
        "scheme": (promotions.PROMOTION, [promo(1), promo(2, ended), promo(3, active=False), promo(4, at=ended)]),
        "scheme_apply_mapping": (promotions.APPLIED, [(k, to, True, n, k != 3) for k in (1, 2, 3, 4) for to in (30, 7)]),
        "channel_master": ("Lov_Parent_Id bigint, " + prices.CHANNEL, [(6, 7, "FORMAT_CHANNEL_TYPE", "F7", "f", n, True), (6, 7, "FORMAT_CHANNEL_TYPE", "F7", "f", n, False)]),
        "discount_header": (discounts.DISCOUNT + ", Level_Id bigint", [(k, f"D{k}", f"d{k}", 1, n, k != 3, *stamp(), 77) for k in (1, 2, 3)]),
        "discount_details": (discounts.LINE, [(1, 100, D(1), AT, ended, n, True)]),
        "discount_apply_mapping": (f"{discounts.MAPPING}, {prices.STAMPS}", [(k, 30, 8, 6, n, True, *stamp()) for k in (1, 2)]),
        "location": (prices.PLACE + ", Location_Parent_Id bigint", [(9, "L9", "l", n, True, 8)]),
        "group": (f"{prices.PRICE_GROUP}, Group_Header_Id bigint, {prices.STAMPS}", [
            (60, 820, "PG", "g", n, True, 1, *stamp()), (61, 0, "T3", "t", n, True, 3, *stamp()), (62, 0, "T4", "t", n, False, 4, *stamp()), (63, 0, "T5", "t", n, True, 5, *stamp())]),
        "price_master": (prices.PRICE, [(100, 60, 860, D(3), AT, None, AT, n, True, *stamp()), (100, 60, 860, D(3), AT, None, AT, n, True, *stamp(ended))]),
        "price_apply_mapping": (prices.PRICE_MAPPING, [(1, 60, None, 7, n, True, AT, AT)]),
        "product_level": as_tuples(prices.LEVEL, levels()), "tax_group_header": (prices.TAX_GROUP, [(1, "VAT", n)]),
        "tax_apply_detail": (prices.TAX_LINE, [(1, 1, 100, n, True), (1, 2, 100, n, True)]), "tax_apply_header": (prices.TAX_VALIDITY, [(1, 9, AT, AT, n, *stamp()), (2, 9, AT, AT, n, *stamp(ended))]),
        "retailer_distributor_mapping": (terms.TERMS, [(30, 1, 7, 1, 2, 3, n, True)]),
        "address_detail": (offer_changes.ADDRESS, [(30, kind, 798, n, True, *stamp()) for kind in (741, 742)]),
    }, list_value=[{"Lov_Id": 1, "Lov_Parent_Id": 77, "Lov_Code": "BILL", "Lov_Type": "X", "Lov_name": "x", "Instance": n, "Active": True}])
    got = {feed.__name__: sorted(((r.code, r.description) for r in feed(src, window).collect()), key=str) for feed in offer_changes.OFFER_FEEDS}
    assert got == {
        "retailer_terms_changes": [("R30", "Shop")],
        "price_changes": [("PG", "P100")],
        "price_scope_changes": [("PG", "g")],
        "tax_changes": [("P100", "VAT")],
        "discount_changes": [("D1", "d1"), ("D2", "d2")],
        "discount_retailer_changes": [("D1", "R30"), ("D2", None)],
        "discount_channel_changes": [("D1", "F7")],
        "promotion_changes": [("S1", "s1"), ("S2", "s2"), ("S3", "s3")],
        "promotion_retailer_changes": [("S1", "R30"), ("S1", None)],
        "promotion_channel_changes": [("S1", "F7"), ("S2", "F7"), ("S3", "F7")],
        "tagging_changes": [("T3", "t")],
    }
    one = offer_changes.price_changes(src, window).first()
    assert (one.creator_code, one.editor_name, one.module) == ("S2", "Leo Paz", "M13_PriceMaster")
    bare = build()
    assert all(feed(bare, window).isEmpty() for feed in offer_changes.OFFER_FEEDS)

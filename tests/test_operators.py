import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow import loads, queries
from depotflow.functions.scalars import (
    VISIT_DAY_TOKENS, business_date, full_name, pack_split, route_from_user_code, token_flags, twelve_hour_text,
)
from depotflow.operators import filters
from depotflow.operators.aggregates import bucket_sum, dedupe, latest_per_key
from depotflow.operators.joins import (
    decode, flatten_down, flatten_up, pair_roles, same_minute_join, supervisor_of, with_actor,
)
from depotflow.operators.quality import Rule, split, violation_report
from depotflow.sources import Sources
from depotflow.sources.sinks import TableStore, conform

NODES = "id bigint, parent bigint, lvl bigint, code string, Instance string, Active boolean"


def test_flatten_up_blanks_everything_above_a_broken_link(spark):
    nodes = spark.createDataFrame([
        (1, None, 1, "B", "N", True), (2, 1, 2, "C", "N", True), (3, 2, 3, "S", "N", False),
        (4, 3, 5, "K1", "N", True), (5, 2, 5, "K2", "N", True),
        (2, 1, 2, "C-other-tenant", "R", True),
    ], NODES)
    leaves = nodes.where("lvl = 5").select("id", "Instance", "parent")
    out = flatten_up(leaves, nodes, [("seg", 3), ("cat", 2), ("brand", 1)], id_col="id", parent_col="parent",
                     level_col="lvl", carry={"code": "code"}, start_parent="parent")
    rows = {r.id: (r.seg_code, r.cat_code, r.brand_code) for r in out.collect()}
    # K1's segment is inactive; K2 hangs from a category where a segment is expected
    assert rows == {4: (None, None, None), 5: (None, None, None)}
    out2 = flatten_up(leaves, nodes, [("seg", 3)], id_col="id", parent_col="parent", level_col="lvl",
                      carry={"code": "code"}, start_parent="parent", require_active=False)
    assert {r.id: r.seg_code for r in out2.collect()} == {4: "S", 5: None}


def test_flatten_down_pads_short_branches(spark):
    nodes = spark.createDataFrame([
        (1, None, 1, "root", "N", True), (2, 1, 2, "a", "N", True), (3, 1, 2, "b", "N", True),
        (4, 2, 3, "a1", "N", True), (5, 3, 3, "b1", "N", False),
    ], NODES)
    out = flatten_down(nodes, ["l1", "l2", "l3"], id_col="id", parent_col="parent", carry={"code": "code"})
    got = sorted((r.l1_code, r.l2_code, r.l3_code) for r in out.collect())
    assert got == [("root", "a", "a1"), ("root", "b", None)]


def test_supervisor_of_walks_to_the_parent_position(spark):
    users = spark.createDataFrame(
        [(10, "V10", "Ana", "Ruiz", "N"), (20, "S20", "Luis", "Paz", "N"), (21, "S21", "Eva", None, "N")],
        "User_Id bigint, User_Code string, First_Name string, Last_Name string, Instance string")
    pum = spark.createDataFrame([(10, 100, "N"), (20, 200, "N"), (21, 200, "N")],
                                "User_Id bigint, Position_Id bigint, Instance string")
    pos = spark.createDataFrame([(100, 200, "N"), (200, None, "N")], "Position_Id bigint, Parent_Id bigint, Instance string")
    facts = spark.createDataFrame([(10, "N"), (99, "N")], "uid bigint, Instance string")
    got = sorted((r.uid, r.supervisor_code, r.supervisor_name) for r in supervisor_of(facts, "uid", pum, pos, users).collect())
    assert got == [(10, "S20", "Luis Paz"), (10, "S21", None), (99, None, None)]


def test_same_minute_join_and_role_pairs(spark):
    a = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 10, 5, 59)), (2, dt.datetime(2025, 1, 1, 10, 6))], "u bigint, t timestamp_ntz")
    b = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 10, 5, 1), "M")], "uid bigint, ts timestamp_ntz, mod string")
    got = sorted((r.u, r.mod) for r in same_minute_join(a, b, [("u", "uid")], "t", "ts").collect())
    assert got == [(1, "M"), (2, None)]
    m = spark.createDataFrame([("r1", "pre", "P1"), ("r1", "del", "D1"), ("r1", "del", "D2"), ("r2", "pre", "P2")],
                              "shop string, role string, route string")
    pairs = sorted((r.shop, r.pre_route, r.del_route) for r in pair_roles(m, ["shop"], "role", ("pre", "del"), ["route"]).collect())
    assert pairs == [("r1", "P1", "D1"), ("r1", "P1", "D2")]


def test_decode_and_actor_lookups_never_multiply(spark):
    codes = spark.createDataFrame([
        (7, "T", "X7", "N", True), (7, "T", "X7", "N", True), (7, "T", "X7-old", "N", False), (7, "T", "R7", "R", True),
    ], "Lov_Id bigint, Lov_Type string, Lov_Code string, Instance string, Active boolean")
    df = spark.createDataFrame([(7, "N"), (7, "R"), (8, "N")], "t bigint, Instance string")
    got = sorted(((r.t, r.Instance, r.code) for r in decode(df, codes, "t", "T", {"Lov_Code": "code"}).collect()), key=str)
    assert got == sorted([(7, "N", "X7"), (7, "R", "R7"), (8, "N", None)], key=str)
    users = spark.createDataFrame([(1, "U1", "A", "B", "N"), (1, "U1", "A", "B", "N")],
                                  "User_Id bigint, User_Code string, First_Name string, Last_Name string, Instance string")
    rows = with_actor(spark.createDataFrame([(1, "N")], "c bigint, Instance string"), users, "c", "code", "name").collect()
    assert [(r.code, r.name) for r in rows] == [("U1", "A B")]


def test_scalars(spark):
    df = spark.createDataFrame([(7, 3, "MON,W1", "V02001X1234", dt.datetime(2025, 3, 4, 13, 5, 9)),
                                (None, 3, None, "V1", dt.datetime(2025, 3, 4, 0, 0, 0)),
                                (5, 0, "SUN", None, None)],
                               "q int, s int, plan string, code string, ts timestamp_ntz")
    packs, pieces = pack_split("q", "s")
    rows = df.select(
        packs.alias("p"), pieces.alias("r"), *token_flags("plan", VISIT_DAY_TOKENS[:1] + VISIT_DAY_TOKENS[6:]),
        route_from_user_code("code").alias("route"), twelve_hour_text("ts").alias("t12"),
        full_name("code", "plan").alias("nm"),
    ).collect()
    assert [(r.p, r.r, r.MON, r.SUN, r.route, r.t12) for r in rows] == [
        (7 / 3, 1, 1, 0, "1234", "03/04/25 01:05:09 PM"), (0, 0, 0, 0, "", "03/04/25 12:00:00 AM"), (0, 0, 0, 1, None, None)]
    assert rows[1].nm is None
    utc = spark.createDataFrame([(dt.datetime(2025, 3, 5, 3, 0),)], "ts timestamp")
    assert utc.select(business_date(F.col("ts"), "America/Mexico_City", 1)).first()[0] == dt.date(2025, 3, 3)


def test_bucket_sums_dedupe_and_newest_version(spark):
    df = spark.createDataFrame([("k", "Tray", 2), ("k", "Tray", None), ("k", "Bag", None), ("k", "TRAY", 5)],
                               "k string, u string, q int")
    r = df.groupBy("k").agg(bucket_sum("u", "Tray", "q").alias("t"), bucket_sum("u", "Bag", "q").alias("b")).first()
    assert (r.t, r.b) == (2, 0)
    only_null = spark.createDataFrame([("k", "Bag", None)], "k string, u string, q int")
    assert only_null.groupBy("k").agg(bucket_sum("u", "Bag", "q").alias("b")).first().b is None
    v = spark.createDataFrame([("a", None, 1), ("a", dt.datetime(2025, 1, 1), 2), (None, None, 3), (None, None, 4)],
                              "k string, ts timestamp_ntz, x int")
    assert sorted(((r.k, r.x) for r in latest_per_key(v, ["k"], "ts").collect()), key=str) == sorted([("a", 2), (None, 4)], key=str)
    assert dedupe(v, ["k"]).count() == 2


def test_rules_split_and_report(spark):
    df = spark.createDataFrame([("a", True), (None, True), ("c", None)], "code string, active boolean")
    rules = [Rule("has_code", "code IS NOT NULL"), Rule("is_active", "active = true")]
    kept, bad = split(df, rules)
    assert [r.code for r in kept.collect()] == ["a"]
    assert sorted(((r.code, tuple(r.broken_rules)) for r in bad.collect()), key=str) == sorted(
        [(None, ("has_code",)), ("c", ("is_active",))], key=str)
    rep = {r.rule: (r.rows_checked, r.violations) for r in violation_report(df, "d", rules).collect()}
    assert rep == {"has_code": (3, 1), "is_active": (3, 1)}


def test_snapshot_append_new_and_conform(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    cur = spark.createDataFrame([("v1", 10)], "voucher string, amount int")
    store.snapshot(cur, "hist", dt.date(2025, 1, 1))
    store.snapshot(cur.union(spark.createDataFrame([("v2", 5)], cur.schema)), "hist", dt.date(2025, 1, 2))
    store.snapshot(cur, "hist", dt.date(2025, 1, 2))
    assert store.slice_count("hist", "storeday", dt.date(2025, 1, 1)) == 1
    assert store.slice_count("hist", "storeday", dt.date(2025, 1, 2)) == 1
    log = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    store.append_new(log, "log", ["k"])
    store.append_new(log.union(spark.createDataFrame([("b", 3)], log.schema)), "log", ["k"])
    assert sorted(store.read("log").collect(), key=str) == sorted([("a", 1), (None, 2), ("b", 3)], key=str)
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("k", T.StringType())])
    assert conform(log, schema).schema == schema
    with pytest.raises(ValueError):
        conform(log.drop("v"), schema)


def test_validity_and_trailing_windows(spark):
    as_of = dt.date(2025, 3, 31)
    days = [None, dt.datetime(2024, 9, 29, 23), dt.datetime(2024, 9, 30), dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 31, 5)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d timestamp_ntz")

    def kept(condition):
        return [r.i for r in df.where(condition).orderBy("i").collect()]

    assert kept(filters.trailing_months("d", as_of, 6)) == [2, 3, 4]
    assert kept(filters.trailing_days("d", as_of, 30)) == [3, 4]
    assert kept(filters.unexpired("d", as_of)) == [4]
    assert kept(filters.open_ended("d")) == [0]


def test_backfill_writes_every_day(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    result = loads.backfill_van_loads(Sources(spark, sf001), store)
    assert result.rows == queries.van_loads_backfill(spark, sf001).count() > 0

"""Channel paths, batch and streamed, on a small made-up channel tree."""

import datetime as dt

from depotflow.plans.channels import channel_paths
from depotflow.sources import Sources, TableStore
from depotflow.sources.tables import RAW_SCHEMAS
from depotflow.streaming.channel_paths import compact_nodes, current_channel_paths, start_channel_path_stream
from tests.helpers import bag, write_tables

T0 = dt.datetime(2025, 1, 1, 10, 0)

NAT, ACC, SUB, FMT = "NATIONAL_CHANNEL_TYPE", "ACCOUNT_CHANNEL_TYPE", "SUB_CHAIN_TYPE", "FORMAT_CHANNEL_TYPE"


def node(lov_id, parent, code, lov_type, tenant="National", active=True, at=T0):
    return (lov_id, parent, code, lov_type, f"name {code}", tenant, active, at, at, 1, 1)


# made-up channel codes: two tenants reusing ids, an inactive sub-chain, a
# code of another type under a national account, a national account alone
TREE = [
    node(1, None, "N1", NAT), node(2, 1, "A1", ACC), node(3, 1, "A2", ACC),
    node(4, 2, "S1", SUB), node(5, 2, "S2", SUB, active=False),
    node(6, 4, "F1", FMT), node(7, 4, "F2", FMT),
    node(8, 1, "P1", "PLANT"), node(9, None, "N2", NAT),
    node(1, None, "RN1", NAT, tenant="Regional"), node(2, 1, "RA1", ACC, tenant="Regional"),
]


def path(n, a=None, s=None, f=None, tenant="National"):
    out = []
    for code in (n, a, s, f):
        out += [code, f"name {code}" if code else None]
    return (*out, tenant)


def test_batch_paths_pad_short_branches_and_keep_tenants_apart(spark):
    nodes = spark.createDataFrame(TREE, RAW_SCHEMAS["list_value"])
    got = channel_paths(nodes).collect()
    assert bag(got) == bag([
        path("N1", "A1", "S1", "F1"), path("N1", "A1", "S1", "F2"), path("N1", "A2"), path("N2"),
        path("RN1", "RA1", tenant="Regional"),
    ])
    # sorted by the level codes, a missing level first
    assert [r.National_Account_Code for r in got] == ["N1", "N1", "N1", "N2", "RN1"]
    assert got[0].Account_Channel_Code == "A1" and got[2].Account_Channel_Code == "A2"


def test_channel_master_rows_join_the_code_list(spark, tmp_path):
    folder = str(tmp_path / "raw")
    schema = RAW_SCHEMAS["list_value"]
    spark.createDataFrame([r for r in TREE if r[3] == SUB], schema).write.parquet(f"{folder}/list_value.parquet")
    spark.createDataFrame([r for r in TREE if r[3] != SUB], schema).write.parquet(f"{folder}/channel_master.parquet")
    from depotflow.plans.channels import channel_hierarchy

    got = channel_hierarchy(Sources(spark, folder)).collect()
    assert path("N1", "A1", "S1", "F2") in bag(got)
    assert len(got) == 5


def test_stream_applies_deactivation_and_late_versions_and_survives_restart(spark, tmp_path):
    schema = RAW_SCHEMAS["list_value"]
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "tables"))
    ck = str(tmp_path / "checkpoint")
    spark.createDataFrame(TREE, schema).coalesce(1).write.mode("append").parquet(landing)
    start_channel_path_stream(spark, landing, store, ck).awaitTermination()
    assert len(current_channel_paths(store).collect()) == 5

    later = [
        node(3, 1, "A2", ACC, active=False, at=T0 + dt.timedelta(hours=2)),  # A2 is switched off
        node(11, 4, "F3", FMT, at=T0 - dt.timedelta(days=900)),  # an old node that arrives last
        node(6, 4, "OLD", FMT, at=T0 - dt.timedelta(days=1)),  # an older version of F1
        node(9, None, "N2", NAT),  # delivered again
    ]
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(landing)
    start_channel_path_stream(spark, landing, store, ck).awaitTermination()
    # a restart with nothing new changes nothing
    start_channel_path_stream(spark, landing, store, ck).awaitTermination()
    want = bag([
        path("N1", "A1", "S1", "F1"), path("N1", "A1", "S1", "F2"), path("N1", "A1", "S1", "F3"),
        path("N2"), path("RN1", "RA1", tenant="Regional"),
    ])
    assert bag(current_channel_paths(store).collect()) == want
    compact_nodes(store)
    assert bag(current_channel_paths(store).collect()) == want
    assert store.read("channel_nodes").select("batch").distinct().count() == 1


def test_stream_result_does_not_depend_on_how_nodes_are_batched(spark, tmp_path):
    # the newest node arrives first, years ahead of the others
    nodes = [node(6, 4, "F1", FMT, at=T0 + dt.timedelta(days=1500)), node(4, 2, "S1", SUB), node(2, 1, "A1", ACC), node(1, None, "N1", NAT)]
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "tables"))
    for row in nodes:
        spark.createDataFrame([row], RAW_SCHEMAS["list_value"]).coalesce(1).write.mode("append").parquet(landing)
        start_channel_path_stream(spark, landing, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert bag(current_channel_paths(store).collect()) == bag([path("N1", "A1", "S1", "F1")])


def test_retailer_master_with_channel_path_addresses_and_contacts(spark, sf001, tmp_path):
    from depotflow.plans.retailers import retailers

    base = {"Instance": "National", "Active": True, "Created_Date": T0}
    ret = [
        # made-up shops; R1 appears twice as an identical copy
        {**base, "Retailer_Id": 1, "Retailer_Code": "R1", "Retailer_Name": "Shop 1", "Format_Channel_Id": 6,
         "Contact_Person_Id": 50, "Zip_Code": 70, "Regimen_Fiscal": 80, "Tax_Number": "TX1"},
        {**base, "Retailer_Id": 1, "Retailer_Code": "R1", "Retailer_Name": "Shop 1", "Format_Channel_Id": 6,
         "Contact_Person_Id": 50, "Zip_Code": 70, "Regimen_Fiscal": 80, "Tax_Number": "TX1"},
        {**base, "Retailer_Id": 2, "Retailer_Code": "R2", "Retailer_Name": "Shop 2", "Format_Channel_Id": 99},
    ]
    lv_cols = spark.read.parquet(f"{sf001}/list_value.parquet").columns
    codes = [dict(zip(lv_cols, r)) for r in TREE if r[3] == SUB] + [
        {"Lov_Id": 80, "Lov_Code": "601", "Lov_Type": "TAX_SYSTEM_TYPE", "Lov_name": "General", **base}]
    root = write_tables(spark, str(tmp_path / "raw"), sf001, {"retailer": ret, "list_value": codes})
    spark.createDataFrame([r for r in TREE if r[3] != SUB], RAW_SCHEMAS["list_value"]).write.parquet(
        f"{root}/channel_master.parquet")
    spark.createDataFrame([
        (1, "National", True, 742, 798, "Main St", "Centro", 19.4, -99.1),
        (1, "National", True, 741, 798, "Bill St", "Norte", None, None),
        (1, "National", True, 741, 799, "Other customer type", "X", None, None),
    ], "Customer_Id bigint, Instance string, Active boolean, Address_Type_Id bigint, Customer_Type_Id bigint, "
       "Address_1 string, Address_2 string, Geo_Latitude double, Geo_Longitude double"
    ).selectExpr("*", *[f"CAST(NULL AS string) AS `{c}`" for c in (
        "Numero_Exterior", "Numero_Interior", "City", "Address_3", "State", "País", "Pin_Code", "Telephone",
        "Email", "Entre_Calle_1", "Entre_Calle_2", "Landmark")]).write.parquet(f"{root}/address_detail.parquet")
    spark.createDataFrame([
        (50, 0, "National", True, 1, 7, "Ana"), (51, 1, "National", True, 0, 0, "Luis"),
    ], "Contact_Person_Id bigint, Customer_Id bigint, Instance string, Active boolean, Is_Primary_Contact int, "
       "Sales_Center_Id bigint, First_Name string").write.parquet(f"{root}/contact_person_detail.parquet")
    spark.createDataFrame([(70, "National", "LOC-70")], "Location_Id bigint, Instance string, Location_Code string"
                          ).write.parquet(f"{root}/location.parquet")

    got = {r.retailer_code: r for r in retailers(Sources(spark, root)).collect()}
    assert retailers(Sources(spark, root)).count() == 2
    r1 = got["R1"]
    assert (r1.national_account_code, r1.account_channel_code, r1.sub_chain_code, r1.format_channel_code) == (
        "N1", "A1", "S1", "F1")
    assert (r1.del_street_name, r1.del_neighborhood, r1.lat_position, r1.inv_street_name) == ("Main St", "Centro", 19.4, "Bill St")
    assert (r1.contact_person1, r1.contact_person2, r1.retailer_location_code) == ("Ana", "Luis", "LOC-70")
    assert (r1.regimen_fiscal_code, r1.regimen_fiscal, r1.taxpayer_id) == ("601", "General", "TX1")
    r2 = got["R2"]  # unknown format channel: no path, no address
    assert (r2.national_account_code, r2.del_street_name, r2.contact_person1) == (None, None, None)

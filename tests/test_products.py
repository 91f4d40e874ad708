"""Product master and salability with the optional price, unit-conversion
and attribute tables present, on a small made-up catalogue."""

import datetime as dt
from decimal import Decimal

from depotflow.plans.masters import product_salability, products
from depotflow.sources import Sources
from tests.helpers import write_tables

T = dt.datetime(2025, 3, 1, 8, 0)


def prod(pid, parent, level, code, name=None, uom=None, tray=None, group=None, active=True):
    return {
        "Product_Id": pid, "Product_Parent_Id": parent, "Product_Level_Id": level, "Product_Code": code,
        "Full_Description": name or f"name {code}", "Short_Description": code, "Unit_Measure_Id": uom,
        "Mapped_Tray_Id": tray, "Uom_Group_Id": group, "Product_Weight": 0.5, "Bar_Code": f"bc{pid}",
        "Sequence": pid, "Is_Salable": True, "Is_Returnable": False, "Instance": "National", "Active": active,
    }


# made-up catalogue: company > brand > category > two segments > lines > SKUs, one tray product
CATALOGUE = [
    prod(60, None, 6, "CO"), prod(10, 60, 1, "BR"), prod(20, 10, 2, "CA"),
    prod(30, 20, 3, "SG", name="Pan"), prod(31, 20, 3, "SE", name="Envase"),
    prod(40, 30, 4, "LN"), prod(41, 31, 4, "LE"),
    prod(100, 40, 5, "SKU100", uom=5, tray=900, group=7),
    prod(101, 41, 5, "SKU101", uom=5, group=7),
    prod(102, 40, 5, "SKU102", uom=99, group=8),
    prod(103, 40, 5, "SKU103", active=False),
    prod(900, None, 9, "T-900"),
]


def _folder(spark, sf001, tmp_path):
    root = write_tables(spark, str(tmp_path / "raw"), sf001, {
        "product": CATALOGUE,
        "list_value": [{"Lov_Id": 5, "Lov_Code": "PZ", "Lov_Type": "PRODUCT_UOM", "Lov_name": "Pieza",
                        "Instance": "National", "Active": True, "Created_Date": T}],
    })
    spark.createDataFrame([
        (100, "National", 1, 860, None, True, Decimal("12.50")),
        (100, "National", 1, 860, T, True, Decimal("11.00")),  # ended price
        (100, "National", 2, 860, None, True, Decimal("99.00")),  # another price group
    ], "Product_Id bigint, Instance string, Group_Id bigint, Product_Uom_Id bigint, Effective_To timestamp, "
       "Active boolean, Price decimal(18,4)").write.parquet(f"{root}/price_master.parquet")
    spark.createDataFrame([
        (7, "National", 861, 1, 12, True), (7, "National", 862, 1, 6, True), (7, "National", 860, 0, 1, True),
        (7, "National", 863, 1, 2, False),  # inactive conversion
        (8, "National", 861, 1, 24, True),
    ], "Uom_Group_Id bigint, Instance string, Product_Uom_Type_Id bigint, Conversion_Uom_Type_Id bigint, "
       "Conversion_Qty int, Active boolean").write.parquet(f"{root}/product_uom_group_mapping.parquet")
    spark.createDataFrame([
        (100, "National", True, 1, T), (101, "National", True, 2, T),
        (102, "National", False, 1, T),  # inactive attribute row does not meet an active product
    ], "Product_Id bigint, Instance string, Active boolean, Attributes_Id bigint, Modified_Date timestamp"
    ).write.parquet(f"{root}/product_attributes.parquet")
    return root


def test_product_master_prices_units_trays_and_packs(spark, sf001, tmp_path):
    src = Sources(spark, _folder(spark, sf001, tmp_path))
    got = {r.product_code: r for r in products(src).collect()}
    assert sorted(got) == ["SKU100", "SKU101", "SKU102", "SKU103"]
    a = got["SKU100"]
    assert (a.line_code, a.segment_code, a.category_code, a.brand_code, a.company_code) == ("LN", "SG", "CA", "BR", "CO")
    assert (a.unit_measure, a.tray_code, a.piece_price, a.pack1_size, a.pack2_size) == ("PZ", "T-900", Decimal("12.5000"), 12, 6)
    b = got["SKU101"]  # a container: no tray pack
    assert (b.segment_name, b.pack1_size, b.pack2_size, b.piece_price, b.tray_code) == ("Envase", 0, 6, None, None)
    c = got["SKU102"]  # only a tray conversion: the smallest pack equals it and is shown as 0
    assert (c.unit_measure, c.pack1_size, c.pack2_size) == (None, 24, 0)
    d = got["SKU103"]  # inactive SKUs stay in the master, without a unit group
    assert (d.active, d.pack1_size, d.pack2_size, d.line_code) == (False, 0, None, "LN")
    assert products(src).count() == len(got)


def test_product_master_without_optional_tables(spark, sf001, tmp_path):
    root = write_tables(spark, str(tmp_path / "raw"), sf001, {"product": CATALOGUE})
    got = {r.product_code: r for r in products(Sources(spark, root)).collect()}
    assert (got["SKU100"].piece_price, got["SKU100"].pack1_size, got["SKU100"].pack2_size) == (None, 0, None)


def test_salability_labels(spark, sf001, tmp_path):
    src = Sources(spark, _folder(spark, sf001, tmp_path))
    got = {r.product_code: (r.set_product_salable, r.modified_date) for r in product_salability(src).collect()}
    assert got == {"SKU100": ("No Salable", T), "SKU101": ("No Returnable", T), "SKU102": ("Salable", None)}


def test_salability_change_feed(spark, sf001, tmp_path):
    from depotflow.plans.audit_scopes import salability_changes

    root = write_tables(spark, str(tmp_path / "raw"), sf001, {
        "product": CATALOGUE,
        "app_user": [{"User_Id": 7, "User_Code": "U7", "First_Name": "Eva", "Last_Name": "Ruiz",
                      "Instance": "National", "Active": True, "User_Position_Level_Id": 1}],
    })
    inside, outside = dt.datetime(2025, 3, 1, 9, 0), dt.datetime(2025, 2, 1, 9, 0)
    spark.createDataFrame([
        (100, "National", True, 1, 7, T, 7, inside),
        (101, "National", True, 2, 7, T, 7, outside),  # edited before the window
        (103, "National", False, 1, 7, T, 7, inside),  # the SKU is inactive
    ], "Product_Id bigint, Instance string, Active boolean, Attributes_Id bigint, Created_By bigint, "
       "Created_Date timestamp, Modified_By bigint, Modified_Date timestamp"
    ).write.parquet(f"{root}/product_attributes.parquet")
    window = (dt.date(2025, 3, 1), dt.date(2025, 3, 2))
    got = salability_changes(Sources(spark, root), window).collect()
    assert [(r.code, r.description, r.editor_code, r.editor_name, r.module) for r in got] == [
        ("SKU100", "No Salable", "U7", "Eva Ruiz", "ProductSetSalableFlag")]
    bare = write_tables(spark, str(tmp_path / "bare"), sf001, {"product": CATALOGUE})
    assert salability_changes(Sources(spark, bare), window).count() == 0


def test_plant_centres_take_the_company_from_the_first_keyword(spark, sf001, tmp_path):
    from depotflow.plans.masters import plant_centres

    base = {"Instance": "National", "Active": True, "Created_Date": T, "Lov_Type": "PLANT"}
    companies = (("ALBA", "C1", "Alba"), ("BRISA", "C2", "Brisa"), ("COBRE", "C3", "Cobre"))  # made up
    # made-up plants: names with one, two and no company keywords; one inactive plant
    plants = [
        {**base, "Lov_Id": 1, "Lov_Code": "P1", "Lov_name": "PLANTA ALBA NORTE"},
        {**base, "Lov_Id": 2, "Lov_Code": "P2", "Lov_name": "BRISA Y COBRE SUR"},
        {**base, "Lov_Id": 3, "Lov_Code": "P3", "Lov_name": "PLANTA CENTRO"},
        {**base, "Lov_Id": 4, "Lov_Code": "P4", "Lov_name": "ALBA VIEJA", "Active": False},
    ]
    centres = [{"Sales_Center_Id": i, "Sales_Center_Code": f"0{i}", "Sales_Center_Name": f"Centre {i}",
                "Instance": "National", "Active": True} for i in (10, 11)]
    root = write_tables(spark, str(tmp_path / "raw"), sf001, {"list_value": plants, "sales_center": centres})
    spark.createDataFrame([
        (1, 10, "National", True), (1, 10, "National", True), (2, 11, "National", True), (3, 11, "National", True),
        (4, 10, "National", False), (1, 11, "National", False),
    ], "Lov_Id bigint, Sales_Center_Id bigint, Instance string, Active boolean"
    ).write.parquet(f"{root}/business_partner_lov_mapping.parquet")
    got = sorted((r.sales_center_code, r.plant_code, r.company_code, r.company_name)
                 for r in plant_centres(Sources(spark, root), companies).collect())
    assert got == [("010", "P1", "C1", "Alba"), ("011", "P2", "C2", "Brisa"), ("011", "P3", None, None)]
    bare = write_tables(spark, str(tmp_path / "bare"), sf001, {"list_value": plants, "sales_center": centres})
    assert plant_centres(Sources(spark, bare)).count() == 0

"""Open items, their dated histories, and slices replaced by range."""

import datetime as dt
from decimal import Decimal as D

import pytest

from depotflow import loads
from depotflow.plans import open_items, payroll
from depotflow.sources import TableStore
from tests.test_field import CENTRES, CODES, USERS, build, rows

DAY = dt.date(2025, 3, 10)
AT = dt.datetime(2025, 3, 9, 9)


def codes(lov_type, lov_id, code, name):
    return {"Instance": "National", "Active": True, "Lov_Id": lov_id, "Lov_Code": code, "Lov_Type": lov_type, "Lov_name": name}


LISTS = CODES + [
    codes("VOUCHER_TYPE", 600, "LO", "Loan"), codes("EMPLOYEE_VOUCHER_CONCEPT", 601, "FU", "Fuel"),
    codes("EXPENSE_TYPE", 602, "TR", "Travel"), codes("EXPENSE_SUB_TYPE", 603, "TO", "Toll"), codes("META4_POSITION", 604, "SE", "Seller"),
]


def voucher(number, employee=10, date=AT, status="I", active=True):
    return (1, employee, 600, 601, date, number, D(50), D(20), status, AT, "National", 20, active)


RAW = {
    "legal_entity": (open_items.LEGAL_ENTITY, [(7, "BM", "National")]),
    "employee_master": (open_items.EMPLOYEE, [(11, "E11", "Ida", "Sol", "National")]),
    "employee_voucher": (open_items.VOUCHER, [
        voucher("a"), voucher("b", employee=11), voucher("c", employee=99), voucher("paid", status="P"), voucher("gone", active=False),
        voucher("old", date=dt.datetime(2024, 9, 9)), voucher("first", date=dt.datetime(2024, 9, 10)),
    ]),
    "expense_header": (open_items.EXPENSE, [(1, 1, 10, AT, "X1", D(90), True, "National", 20), (2, 1, 10, AT, "X2", D(90), False, "National", 20)]),
    "expense_detail": (open_items.EXPENSE_LINE, [
        (1, 602, 603, D(30), "I", "tolls", "National"), (1, 602, None, D(60), "I", None, "National"), (1, 602, 603, D(1), "P", "", "National"),
        (2, 602, 603, D(1), "I", "", "National"),
    ]),
    "tray_voucher_header": (open_items.TRAY_VOUCHER, [(1, 1, 10, AT, "T1", D(40), "I", "National", True), (2, 1, 10, AT, "T2", D(40), "I", "National", False)]),
    "tray_voucher_detail": (open_items.TRAY_VOUCHER_LINE, [(1, 20, "National"), (1, 21, "National"), (2, 20, "National")]),
}


@pytest.fixture
def src(build):
    centres = [{**CENTRES[0], "Legal_Enitity_Id": 7}]
    return build(RAW, sales_center=centres, list_value=LISTS)


def test_open_items(src, build):
    got = {r["voucher_number"]: r for r in rows(open_items.employee_vouchers(src, DAY))}
    assert set(got) == {"a", "b", "c", "first"}
    assert (got["a"]["user_code"], got["a"]["employee_name"], got["a"]["organisation"]) == ("V1", "Ana Ruiz", "BM")
    assert (got["b"]["user_code"], got["b"]["employee_name"]) == ("E11", "Ida Sol")
    assert (got["c"]["user_code"], got["c"]["purpose"], got["c"]["concept_code"], got["c"]["created_by_code"]) == (None, "Loan", "FU", "S2")
    spent = rows(open_items.expenses(src, DAY))
    assert sorted((r["paid_amount"], r["expense_amount"], r["expense_sub_type"]) for r in spent) == [(30, 90, "Toll"), (60, 90, None)]
    trays = rows(open_items.tray_vouchers(src, DAY))
    assert sorted((r["voucher_number"], r["amount"], r["created_by_code"]) for r in trays) == [("T1", 40, "S1"), ("T1", 40, "S2")]
    assert all(plan(build(), DAY).isEmpty() for plan in loads.OPEN_ITEMS.values())


def test_archive_keeps_days_apart_and_stops_at_the_first_failure(spark, src, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    loads.load_open_items(src, store, DAY)
    report = loads.archive_open_items(store, DAY)
    assert [r[:4] for r in report] == [(h, DAY, "stored", n) for h, n in zip(loads.HISTORIES.values(), (4, 2, 2))]
    before = {h: sorted(map(str, store.read(h).collect())) for h in loads.HISTORIES.values()}
    loads.archive_open_items(store, DAY)
    assert before == {h: sorted(map(str, store.read(h).collect())) for h in loads.HISTORIES.values()}
    assert len(store.read("employee_voucher_history").columns) == 18

    later = DAY + dt.timedelta(days=1)
    read = store.read
    monkeypatch.setattr(store, "read", lambda name: read("no such table" if name == "open_expenses" else name))
    with pytest.raises(loads.ArchiveStopped) as stopped:
        loads.archive_open_items(store, later)
    assert [(r[2], r[3]) for r in stopped.value.report] == [("stored", 4), ("failed", None), ("not run", None)]
    days = {h: {r.storeday for r in read(h).collect()} for h in loads.HISTORIES.values()}
    assert days == {"employee_voucher_history": {DAY, later}, "expense_history": {DAY}, "tray_voucher_history": {DAY}}


def sale(day, seller="V1", backup="V1", parent=1, position=604, amount=5):
    return (parent, position, "021", dt.datetime(2025, 3, day, 10), "0005", seller, "Ana", backup, "Bea", D(amount), "National")


def test_payroll_replaces_two_days_at_once(spark, build, tmp_path):
    table = lambda *sales: build({"employee_payroll": (payroll.PAYROLL, list(sales))}, list_value=LISTS)
    first = table(sale(8), sale(9), sale(9, backup="V2", parent=3), sale(10, backup=None, parent=9, position=1), sale(11))
    got = {(str(r["date"]), r["status"], r["organisation"], r["job_position"]) for r in rows(payroll.payroll_sales(first, DAY))}
    assert got == {("2025-03-09", "NORMAL", "OBM", "Seller"), ("2025-03-09", "SUPLENCIA", "RIC", "Seller"), ("2025-03-10", "SUPLENCIA", None, None)}
    store = TableStore(spark, str(tmp_path / "store"))
    stored = lambda: sorted((r.date.day, r.sales_amount) for r in store.read("payroll_sales").collect())
    context = lambda day: loads.RunContext.for_day(dt.date(2025, 3, day))
    assert loads.load_payroll_sales(first, store, context(9)).rows == 3
    assert loads.load_payroll_sales(first, store, context(11)).rows == 2
    assert stored() == [(8, 5), (9, 5), (9, 5), (10, 5), (11, 5)]
    corrected = table(sale(10, amount=7))  # the sales of the 9th were withdrawn
    for _ in range(2):
        assert loads.load_payroll_sales(corrected, store, context(10)).rows == 1
        assert stored() == [(8, 5), (10, 7), (11, 5)]
    assert loads.load_payroll_sales(table(), store, context(9)).rows == 0
    assert stored() == [(10, 7), (11, 5)]
    with pytest.raises(Exception, match="belongs to date = 2025-03-10"):
        store.replace_range(payroll.payroll_sales(corrected, DAY), "payroll_sales", "date", dt.date(2025, 3, 11), dt.date(2025, 3, 12))
    assert stored() == [(10, 7), (11, 5)]


def test_a_snapshot_is_written_by_the_tasks_that_hold_its_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for day in (dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 2)):
        store.snapshot(spark.range(100).repartition(4), "history", day)
    assert len(store.read("history").inputFiles()) == 8
    assert store.read("history").groupBy("storeday").count().select("count").distinct().collect() == [(100,)]

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from depotflow import queries
from depotflow.operators.aggregates import latest_per_key
from depotflow.sources import Sources, TableStore
from depotflow.sources.tables import RAW_TABLES
from depotflow.streaming.invoices import (
    INVOICE_SCHEMA, compact_updates, current_invoices, invoice_state, start_invoice_apply,
)
from depotflow.streaming.van_loads import maintained_fact, start_van_load_stream
from tests.helpers import bag


def _arrive(df, folder, parts, seed):
    """Append ``df`` to ``folder`` as ``parts`` new files in shuffled order."""
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("append").parquet(folder)


def test_invoice_changes_in_any_order_with_restart(spark, sf001, tmp_path):
    changes = spark.read.parquet(f"{sf001}/retailer_due_payment.parquet")
    first, second = changes.randomSplit([0.5, 0.5], seed=7)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "tables"))
    ck = str(tmp_path / "checkpoint")
    _arrive(first, landing, 3, 1)
    start_invoice_apply(spark, landing, store, ck, max_files_per_trigger=1).awaitTermination()
    _arrive(second, landing, 3, 2)
    start_invoice_apply(spark, landing, store, ck, max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new changes nothing; folding the batches neither
    got = current_invoices(invoice_state(store)).collect()
    start_invoice_apply(spark, landing, store, ck).awaitTermination()
    compact_updates(store)
    assert bag(current_invoices(invoice_state(store)).collect()) == bag(got)
    want = current_invoices(latest_per_key(changes, ["Instance", "Invoice_Header_No"], "Update_date")).collect()
    assert bag(got) == bag(want)
    assert len(got) > 0


def test_late_older_change_cannot_revive_a_deleted_invoice(spark, tmp_path):
    def row(no, ts, act, bal):
        return (no, 1, 1, 1, dt.datetime(2025, 1, 1), Decimal(10), Decimal(1), Decimal(0), 1, Decimal(0),
                Decimal(bal), ts, "National", act)

    t1, t2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "tables"))
    ck = str(tmp_path / "checkpoint")
    # newest version of F-1 is inactive and arrives first; F-2 has a NULL stamp and a stamped version
    spark.createDataFrame([row("F-1", t2, False, 0), row("F-2", None, True, 5)], INVOICE_SCHEMA).write.mode("append").parquet(landing)
    start_invoice_apply(spark, landing, store, ck).awaitTermination()
    spark.createDataFrame([row("F-1", t1, True, 9), row("F-2", t1, True, 7)], INVOICE_SCHEMA).write.mode("append").parquet(landing)
    start_invoice_apply(spark, landing, store, ck).awaitTermination()
    got = {r.invoice_header_no: r.balance_amount for r in current_invoices(invoice_state(store)).collect()}
    assert got == {"F-2": Decimal("7.0000")}


def test_van_load_stream_equals_backfill(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    heads = spark.read.parquet(f"{root}/van_load_header.parquet")
    lines = spark.read.parquet(f"{root}/van_load_detail.parquet")
    h1, h2 = heads.randomSplit([0.5, 0.5], seed=3)
    l1, l2 = lines.randomSplit([0.5, 0.5], seed=4)
    hdir, ldir = str(tmp_path / "heads"), str(tmp_path / "lines")
    store = TableStore(spark, str(tmp_path / "tables"))
    ck = str(tmp_path / "checkpoint")
    src = Sources(spark, root)
    # lines of the second half arrive before their headers
    _arrive(h1, hdir, 2, 1)
    _arrive(l1, ldir, 2, 2)
    _arrive(l2, ldir, 1, 3)
    start_van_load_stream(spark, src, hdir, ldir, store, ck, max_files_per_trigger=2).awaitTermination()
    _arrive(h2, hdir, 2, 4)
    start_van_load_stream(spark, src, hdir, ldir, store, ck, max_files_per_trigger=2).awaitTermination()
    got = maintained_fact(store).collect()
    want = queries.van_loads_backfill(spark, root).collect()
    assert bag(got) == bag(want)
    assert len(want) > 0


def test_van_load_stream_started_with_lines_only(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    hdir, ldir = str(tmp_path / "heads"), str(tmp_path / "lines")
    store, ck, src = TableStore(spark, str(tmp_path / "tables")), str(tmp_path / "checkpoint"), Sources(spark, root)
    heads = spark.read.parquet(f"{root}/van_load_header.parquet")
    heads.where("false").write.parquet(hdir)
    _arrive(spark.read.parquet(f"{root}/van_load_detail.parquet"), ldir, 1, 1)
    want = queries.van_loads_backfill(spark, root)
    start_van_load_stream(spark, src, hdir, ldir, store, ck).awaitTermination()
    assert maintained_fact(store).schema.simpleString() == want.schema.simpleString() and maintained_fact(store).isEmpty()
    _arrive(heads.where("Status = 'R'"), hdir, 1, 2)
    start_van_load_stream(spark, src, hdir, ldir, store, ck).awaitTermination()
    assert maintained_fact(store).isEmpty()
    _arrive(heads.where("Status <> 'R' OR Status IS NULL"), hdir, 3, 3)
    start_van_load_stream(spark, src, hdir, ldir, store, ck, max_files_per_trigger=1).awaitTermination()
    assert bag(maintained_fact(store).collect()) == bag(want.collect())


def test_streams_read_tables_kept_as_folders_of_files(spark, data_root, tmp_path):
    plain, split = f"{data_root}/sf0.001", str(tmp_path / "split")
    for name in RAW_TABLES:
        spark.read.parquet(f"{plain}/{name}.parquet").repartition(2).write.parquet(f"{split}/{name}.parquet")
    for query in (queries.channel_change_stream, queries.invoice_changes_apply, queries.van_loads_stream):
        got = bag(query(spark, split).collect())
        assert got and got == bag(query(spark, plain).collect()), query.__name__
    assert bag(queries.stream_channel_hierarchy(spark, split).collect()) == bag(queries.stream_channel_hierarchy(spark, plain).collect())

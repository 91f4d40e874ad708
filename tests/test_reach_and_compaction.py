import pyarrow.parquet as pq

from depotflow import queries
from depotflow.sources.sinks import compact_folder, partition_bytes
from tests.helpers import bag, duck

EXACT_REACH = """
SELECT h.Instance, r.Route_Code, CAST(date_trunc('month', h."Date") AS DATE) AS m,
       count(*) AS orders, count(DISTINCT h.Retailer_Id) AS shops
FROM sales_order_header h
LEFT JOIN route r ON h.Route_Id = r.Route_Id AND h.Instance = r.Instance
WHERE h.Active AND h.Retailer_Id IS NOT NULL
GROUP BY ALL
"""


def test_reach_estimates_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = {(r.instance, r.route_code, r.month): r for r in queries.route_retailer_reach_approx(spark, root).collect()}
    exact = duck(root).execute(EXACT_REACH).fetchall()
    assert len(got) == len(exact)
    close = 0
    for inst, code, month, orders, shops in exact:
        r = got[(inst, code, month)]
        assert r.orders == orders
        err = abs(r.retailers_approx - shops)
        assert err <= 0.10 * shops + 2
        close += err <= max(2, 0.05 * shops)
    assert close >= 0.95 * len(exact)


def test_compaction_keeps_rows_and_sizes_files(spark, sf001):
    src = f"{sf001}/van_load_detail.parquet"
    out = queries.compact_table(spark, sf001)
    assert out.schema == spark.read.parquet(src).schema
    assert bag(out.collect()) == bag(spark.read.parquet(src).collect())
    files = [f for f in out.inputFiles()]
    # the sample table is far below 128 MiB, so it becomes a single file
    assert len(files) == 1
    assert pq.ParquetFile(files[0].replace("file:", "")).metadata.num_rows == out.count()


def rows_of_files(frame):
    return sorted((pq.ParquetFile(f.removeprefix("file:").replace("///", "/")).metadata.num_rows for f in frame.inputFiles()), reverse=True)


def test_compaction_fills_files_and_leaves_one_rest(spark, sf001, tmp_path):
    src = f"{sf001}/van_load_detail.parquet"
    size = sum(partition_bytes(spark, src).values())
    dst = str(tmp_path / "compacted")
    compact_folder(spark, src, dst, target_bytes=int(size / 3.3))
    copy = spark.read.parquet(dst)
    counts = rows_of_files(copy)
    assert len(counts) == 4
    assert counts[0] == counts[2] and 0.2 * counts[0] < counts[3] < 0.4 * counts[0]
    assert bag(copy.collect()) == bag(spark.read.parquet(src).collect())


def test_compaction_keeps_partitions(spark, tmp_path):
    src, dst = str(tmp_path / "table"), str(tmp_path / "compacted")
    rows = spark.range(3000).selectExpr("id", "CAST(DATE'2025-01-01' + CAST(id % 3 AS int) AS date) AS day")
    rows.repartition(5).write.partitionBy("day").parquet(src)
    compact_folder(spark, src, dst)
    copy = spark.read.parquet(dst)
    assert bag(copy.collect()) == bag(rows.collect())
    assert rows_of_files(copy) == [1000, 1000, 1000]

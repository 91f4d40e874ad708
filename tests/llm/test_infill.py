"""Rearranged texts against plain string work, and back again."""

import hashlib
import re

from pyspark.sql import functions as F

from depotflow.llm import infill

TEXTS = ["", None, "one", "a\nb\nc", "\n\n\n", "end\n", "é\n\U0001f600漢\n", "has <S> mark\nx", "line\n" * 50_000, "x" * 300_000, "a<\nb>\r\nc", "$1 \\2\nb{2}\n"]


def expected(doc_id, text, seed, percent, spm):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < spm:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_at_lines_and_restored(spark):
    texts = TEXTS * 12
    docs = spark.createDataFrame([(i, t, 1, "f") for i, t in enumerate(texts)], "doc_id bigint, text string, n int, form string")
    for percent, spm in ((100, 50), (60, 20)):
        done = infill.fill_in_middle(docs, percent=percent, spm_percent=spm)
        rows = done.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id], 7, percent, spm)
            assert r.back == (texts[r.doc_id] or "")


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a\nb")], "doc_id bigint, text string")
    rows = infill.fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({r.output for r in rows if r.doc_id == 1}) == 1
    assert infill.fill_in_middle(docs.where("false")).count() == 0

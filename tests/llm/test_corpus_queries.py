"""The corpus queries on the odd sample documents, against plain computations."""

import hashlib
import re
import zlib

from depotflow.llm import queries
from depotflow.llm.tables import read_table
from tests.llm.test_corpus_operators import left_without_windows, pattern_spans


def test_query_digests(spark, data_root, tmp_path):
    docs = read_table(spark, f"{data_root}/odd", "documents")
    some = docs.orderBy("doc_id").limit(300)
    some.union(some.where("doc_id % 50 = 3")).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, f"{data_root}/odd", "labels").write.parquet(f"{tmp_path}/labels.parquet")
    rows = read_table(spark, str(tmp_path), "documents").collect()
    texts = {r.doc_id: r.text or "" for r in rows}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    order = sorted(texts)
    left = dict(zip(order, left_without_windows([texts[i] for i in order])))
    passages = queries.repeated_passages(spark, str(tmp_path)).collect()
    assert len(passages) == len(rows) > 300
    for r in passages:
        assert (r.n_removed, r.kept_sha256) == (left[r.doc_id][0], sha(left[r.doc_id][1]))

    for r in queries.personal_data(spark, str(tmp_path)).collect():
        base = [f"{k}:{a}:{b}" for k, a, b in pattern_spans(texts[r.doc_id])]
        assert r.base_sha256 == sha(",".join(base)) and set(base) <= set(r.spans.split(","))

    shards = queries.document_shards(spark, str(tmp_path)).collect()
    assert len(shards) == len(rows)
    for r in shards:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))

    for r in queries.document_quality(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))

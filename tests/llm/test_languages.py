"""The byte network: parts against plain loops, and accuracy on held-out texts."""

import numpy as np
from pyspark.sql import functions as F

from depotflow.llm import languages as lg
from depotflow.llm import queries

# Invented words of three languages.
WORDS = {"aa": "ro tan mika solu veri", "bb": "strok ghend üblich wärt dorn", "cc": "ção lher inho vôo quem"}


def texts(seed, n):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lang = list(WORDS)[i % 3]
        rows.append((" ".join(rng.choice(WORDS[lang].split(), int(rng.integers(3, 200)))), lang))
    return rows


def test_windows_see_each_sequence_once():
    rng = np.random.default_rng(0)
    for n in (0, 1, 252, 253, 254, 256, 257, 2000):
        data = bytes(rng.integers(1, 256, n, dtype=np.uint8))
        cut = lg.windows(data)
        starts = [bytes(w[i : i + 4]) for w in cut for i in range(lg.STEP)]
        assert starts[:n] == [data[i : i + 4].ljust(4, b"\0") for i in range(n)]
        assert len(cut) == max(1, -(-n // lg.STEP))


def test_lookups_equal_plain_sums():
    net = lg.train(*zip(*texts(1, 60)), passes=1)
    held = np.concatenate([lg.windows(t.encode()) for t, _ in texts(2, 20)])
    strongest = []
    for window in held:
        for taps in net.taps:
            responses = [sum(taps[j, window[i + j]] for j in range(len(taps))) for i in range(lg.STEP)]
            strongest.append(np.max(responses, axis=0))
    assert np.allclose(lg.Reader(net).strongest(held), np.reshape(strongest, (len(held), -1)), atol=1e-5)


def test_languages_of_held_out_texts(spark):
    schema = "doc_id int, text string, lang string, score string"
    label = lambda rows: spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)], schema)
    odd = [None, "", " \n", "12 % 3", "²½"]
    net = lg.fit(label(texts(3, 600) + [(None, "aa"), ("ro", None), ("", "bb"), ("7", "zz")]))
    assert net.languages == list(WORDS)
    held_out = texts(4, 150) + [(("ro tan mika " * 200_000), "aa")]
    rows = label(held_out + [(t, None) for t in odd]).select("doc_id", "lang", lg.detect(F.col("text"), net).alias("found")).collect()
    assert sum(r.found.lang == r.lang for r in rows) >= 149
    assert {(r.found.lang, r.found.score) for r in rows[-len(odd) :]} == {("und", 0.0)}
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_without_labels_every_language_is_unknown(spark):
    none = spark.createDataFrame([("ro tan", None)], "text string, lang string")
    assert lg.fit(none) is None and lg.fit(none.where("false")) is None
    assert none.select(lg.detect(F.col("text"), None).alias("f")).first().f.lang == "und"


def test_documents_of_a_folder(spark, data_root):
    rows = queries.document_languages(spark, f"{data_root}/sf0.01").collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and 0.2 < len(held) / len(rows) < 0.5
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97

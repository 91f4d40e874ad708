"""The corpus operators on small made-up tables, odd rows included, each against
a plain computation of the same result."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotflow.llm import fingerprints as fp
from depotflow.llm import minhash, mixing, packing, passages, pii, quality, secrets, sharding, warc
from tests.helpers import bag

SCHEMA = "doc_id bigint, text string, source string, size string, start string, bands string"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names operators use themselves."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, s, "x", "y", "z") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{int(k)}" for k in rng.integers(0, 5000, n)]


ODD = [None, "", "  \n\t ", "one", "one", "two words", "x " * 3000, "é ü 漢字 \U0001f600", None]


# -- fingerprints ------------------------------------------------------------------


def prints(spark, *texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(fp.fingerprint(F.col("text")).alias("f"))
    return [r.f for r in df.collect()]


def test_fingerprints_ignore_order_and_follow_edits(spark):
    a, b = "First line. It goes on!\nSecond line", "Third line, rather long and with many more words in it"
    whole, swapped, one, two, empty, null = prints(spark, f"{a}\n{b}", f"{b}\n{a}", a, b, "", None)
    assert whole == swapped != one
    assert empty == null and set(empty) == {0}
    row = spark.createDataFrame([(whole, one, two)], "w array<bigint>, o array<bigint>, t array<bigint>")
    got = row.select(fp.add(F.col("o"), F.col("t")).alias("sum"), fp.remove(F.col("w"), F.col("o")).alias("rest")).first()
    assert got.sum == whole and got.rest == two


def test_fingerprint_likeness_tells_shared_parts(spark):
    lines = [" ".join(prose(i, 12)) for i in range(60)]
    text, most, other = "\n".join(lines), "\n".join(lines[:45] + lines[:15]), " ".join(prose(99, 700))
    df = spark.createDataFrame([(text, most), (text, other), (text, text), ("", None), (text, "")], "a string, b string")
    near = df.select(fp.likeness(*[fp.balances(fp.fingerprint(F.col(c))) for c in "ab"]).alias("n")).collect()
    assert 0.6 < near[0].n < 0.95 and near[1].n < 0.35
    assert [round(r.n, 6) for r in near[2:]] == [1, 1, 0]


def test_fingerprint_likeness_of_very_many_equal_lines(spark):
    text = "x\n" * 40_000
    both = prints(spark, text, text[: len(text) * 2 // 3] + "y\n" * 13_333)
    df = spark.createDataFrame([tuple(both)], "a array<bigint>, b array<bigint>")
    near = df.select(fp.likeness(fp.balances(F.col("a")), fp.balances(F.col("b"))).alias("n")).first().n
    assert 0.6 < near < 0.95


# -- archives ----------------------------------------------------------------------


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "long page " * 20
    html = [page, None, "", page, "short", "short", "é漢\r\n\r\nWARC/1.1\r\n", "y" * 3_000_000]
    pages = spark.createDataFrame(
        [(i, f"http://example.com/ {i}\r\nX: 1", h, 1) for i, h in enumerate(html)], "page_id bigint, url string, html string, digest int"
    )
    streams = warc.write_archives(pages, str(tmp_path / "a"), "2025-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc.read_records(warc.normalise(streams, str(tmp_path / "b"))).collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == hashlib.sha256(payload).hexdigest()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 0) if i == 3 else ("response", None))
        assert bytes(rows[i].payload) == (b"" if i == 3 else payload)


def test_revisits_name_the_first_page_of_their_payload(spark, tmp_path):
    long, other, far = "long page " * 20, "other page " * 20, 2**60 + 1
    rows = [(5, long), (6, long), (-7, other), (8, other), (8, other), (far, "x" * 100), (far, "x" * 100), (far + 1, "x" * 100), (9, "short")]
    pages = spark.createDataFrame([(i, "http://example.com/", h) for i, h in rows], "page_id bigint, url string, html string").coalesce(1)
    streams = warc.write_archives(pages, str(tmp_path / "a"), "2025-01-01T00:00:00Z")
    found = warc.read_records(warc.normalise(streams, str(tmp_path / "b"))).collect()
    first = [(5, None), (-7, None), (far, None), (9, None)]
    assert bag((r.page_id, r.refers_to) for r in found) == bag([*first, (6, 5), (8, -7), (8, -7), (far, far), (far + 1, far)])
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_no_pages_give_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    streams = warc.write_archives(none, str(tmp_path / "a"), "2025-01-01T00:00:00Z")
    assert warc.read_records(warc.normalise(streams, str(tmp_path / "b"))).count() == 0


# -- quality -----------------------------------------------------------------------


def test_binomial_tail_is_exact():
    from math import comb

    for k, n, p in ((0, 50, 0.1), (3, 200, 0.05), (1, 30, 0.2)):
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.unlikely(k, n, p) == pytest.approx(exact, rel=1e-9)
    assert quality.unlikely(5, 10, 0.1) == 1.0
    assert quality.unlikely(900_000, 10**9, 0.001) < 1e-100


def test_certified_rules_drop_junk_and_keep_good(spark):
    good = [" ".join(prose(i, 60)) for i in range(3000)]
    junk = [" ".join(f"{w}$$$" for w in prose(i, 60)) for i in range(40)]
    docs = documents(spark, good + junk + ODD, None).withColumn("lang", F.when(F.col("doc_id") % 7 > 0, "en"))
    labels = docs.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.keep_good(docs, labels, rate=0.05).collect()}
    assert len(kept & set(range(3000))) >= 0.95 * 3000
    assert not [i for i in range(3000, 3040) if i in kept and i % 7]  # the stratum with enough labels
    assert not kept & set(range(3040, 3040 + len(ODD)))
    unlabelled = {r.doc_id for r in quality.keep_good(docs, labels.where("false")).collect()}
    assert unlabelled == set(range(3040))
    assert quality.keep_good(docs.where("false"), labels).count() == 0


def test_measures_of_odd_texts():
    assert quality.measure(None) == quality.measure("") == (0, 0, 0, 0, 0)
    assert quality.measure("a b c a b c\nx\n\nx\n#|") == (9, 10, 2, 1, 6)


# -- repeated passages -------------------------------------------------------------


def left_without_windows(texts):
    """Words of each text that no window of an earlier text covers, by brute force."""
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for a in range(len(w) - 49):
            first.setdefault(tuple(w[a : a + 50]), i)
    out = []
    for i, w in enumerate(words):
        gone = {j for a in range(len(w) - 49) if first[tuple(w[a : a + 50])] < i for j in range(a, a + 50)}
        out.append((len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


@pytest.mark.parametrize("common", [500, 3])
def test_repeated_passages_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)  # 3: windows of the passage travel alone
    passage = prose(1, 70)
    texts = [" ".join(prose(10 + i, 40 + i) + passage[: 45 + i] + prose(50 + i, 30)) for i in range(20)]
    texts += [texts[3], texts[3], " ".join(passage), "the same " * 80, "the same " * 90, *ODD]
    outline, changed = passages.remove_repeats(documents(spark, texts))
    cut = {r.doc_id: (r.n_removed, r.kept) for r in changed.collect()}
    rows = {r.doc_id: r for r in outline.collect()}
    assert len(rows) == len(texts)
    for i, (n, kept) in enumerate(left_without_windows(texts)):
        if rows[i].copy:
            assert (n, kept) == (rows[i].n_words, "")
        else:
            assert (n, kept) == cut.get(i, (0, " ".join((texts[i] or "").encode().decode().translate({0xA0: "\0"}).split()).replace("\0", " ")))


# -- personal data -----------------------------------------------------------------

# Made-up addresses and numbers.
PERSONAL = (
    "Mail ana.b+1@mail.example.com or @x.yz a@b.c@d.e; call +1 (555) 010-9999, 10.0.0.256 10.0.0.1, "
    "card 4539 1488 0343 6467 not 4539 1488 0343 6468."
)


def test_base_spans_follow_their_patterns():
    found = [(k, PERSONAL[a:b]) for k, a, b in pii.base_spans(PERSONAL)]
    assert found == [
        ("email", "ana.b+1@mail.example.com"),
        ("email", "a@b.c"),
        ("phone", "+1 (555) 010-9999"),
        ("ip", "10.0.0.1"),
        ("card", "4539 1488 0343 6467"),
    ]
    for text in ODD:
        assert pii.spans(text) == []


def pattern_spans(text):
    """The fixed kinds by their plain patterns and checks."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    luhn = lambda d: sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(checks.items()) for m in re.finditer(p, text) if ok(m[0])]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_base_spans_of_random_texts():
    rng = np.random.default_rng(3)
    parts = ["a", "@", ".", "-", "b.c", "10", "0", "255", "+", "(", ") ", " ", "4539148803436467", "1.2.3.4", "x@y.z", "é", "\n", "%"]
    for n in list(rng.integers(1, 40, 4000)):
        text = "".join(parts[int(k)] for k in rng.integers(0, len(parts), n))
        assert pii.base_spans(text) == pattern_spans(text), text


def test_very_long_and_crowded_texts():
    assert pii.base_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)]
    assert pii.base_spans("1.2.3." + "9" * 5000) == []
    crowd = "mail a.b@c.de or 10.1.2.3, contact: Anna Berg 555 123 4567. " * 20_000  # made up; quadratic work would take hours
    assert len(pii.spans(crowd)) == 80_000


def test_names_beyond_the_list_are_found_in_context(spark):
    # made-up contact lines; of the names only Maria is listed
    names = ["Ahmed Khan", "José García", "Ólafur Þórsson", "Maria Smith"]
    lines = [f"for this, contact: {names[i % 4]}, p{i}@example.com or +1 555 010 {1000 + i}" for i in range(200)]
    plain = [f"It was sold by The Big Company in New York, order {10_000_000 + i}" for i in range(200)]
    found = documents(spark, lines + plain).select("doc_id", "text", pii.candidate_spans("text").alias("spans"))
    kept = found.select("doc_id", "text", pii.accepted(F.col("spans"), pii.fit(found)).alias("spans")).collect()
    for r in kept:
        assert [r.text[s.start : s.end] for s in r.spans if s.kind == "name"] == ([names[r.doc_id % 4]] if r.doc_id < 200 else [])


def test_agreement_finds_phone_numbers_without_prefix(spark):
    # made-up contact lines and order lines
    contact = [f"phone 555 {i:03d} {7000 + i} or p{i}@example.com now" for i in range(80)]
    orders = [f"order {10_000_000 + i} shipped" for i in range(80)]
    docs = documents(spark, contact + orders + ODD)
    found = docs.select("doc_id", "text", pii.candidate_spans("text").alias("spans"))
    model = pii.fit(found)
    kept = {r.doc_id: [s.kind for s in r.spans] for r in found.select("doc_id", pii.accepted(F.col("spans"), model).alias("spans")).collect()}
    assert sum("number" in kept[i] for i in range(80)) >= 76
    assert not any(kept[i] for i in range(80, 160 + len(ODD)))
    masked = {r.doc_id: r for r in pii.redact(docs, model).collect()}
    assert masked[0].text == "phone <number> or <email> now" and masked[0].size == "x"
    assert [masked[160 + i].text for i in range(len(ODD))] == ODD
    assert pii.fit(found.where("false")).accepted == set()


# -- packing -----------------------------------------------------------------------


def test_packing_keeps_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [" ".join(prose(i, 5 + 37 * i)) for i in range(40)] + ODD + [" " * 5000 + "x<|endoftext|>"]
    texts += ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> <|endoftext|>\n", "<|endof text|>"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = [np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    rows = packing.pack(documents(spark, texts), 256, folder).collect()
    parts, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
        parts[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id][r.offset] = r.length
    for i, tokens in enumerate(ids):
        assert b"".join(parts[i][s] for s in sorted(parts[i])) == tokens.tobytes()
    for held in sequences.values():
        ends = np.cumsum([held[o] for o in sorted(held)])
        assert [0, *ends[:-1]] == sorted(held) and ends[-1] <= 256
    assert len(sequences) * 256 < 1.05 * sum(map(len, ids)) + 256


def test_classes_fill_sequences():
    rng = np.random.default_rng(0)
    lengths = np.array([p for n in rng.integers(1, 3000, 4000) for p in packing.cuts(int(n), 1024)])
    bins, offsets = packing.fill(lengths, 1024)
    used = np.bincount(bins, lengths)
    assert used.max() <= 1024 and lengths.sum() / (1024 * len(used)) > 0.98
    assert packing.fill(np.empty(0, np.int64), 1024)[0].size == 0


# -- near duplicates ---------------------------------------------------------------


def components_by_brute_force(texts, words, percent):
    sets = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(texts))], [len(s) for s in sets]


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = prose(5, 150)
    texts = []
    for i in range(60):  # more and more edited copies: some only linked through others
        words = list(base)
        for k in rng.integers(0, 150, i // 8):
            words[k] = f"edit{rng.integers(0, 40)}"
        texts.append(" ".join(words))
    texts += [t.upper() for t in texts[:3]] + [" ".join(prose(100 + i, 30)) for i in range(20)] + ODD + ["One", "two  WORDS"]
    rows = {r.doc_id: r for r in minhash.near_duplicates(documents(spark, texts), words=3, percent=85).collect()}
    roots, sizes = components_by_brute_force(texts, 3, 85)
    assert [(rows[i].component_id, rows[i].n_shingles) for i in range(len(texts))] == list(zip(roots, sizes))
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_links_within_a_loose_crowd(spark):
    """Pairs just at the threshold among many texts that share less."""
    rng = np.random.default_rng(11)
    base, texts = prose(6, 200), []

    def edited(words, times):
        places = rng.choice(len(words) // 5, times, replace=False) * 5
        return [f"edit{rng.integers(0, 10**9)}" if i in places else w for i, w in enumerate(words)]

    for _ in range(250):
        one = edited(base, 12)
        texts += [" ".join(one), " ".join(edited(one, 7))]
    rows = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, texts), words=3, percent=80).collect()}
    roots, _ = components_by_brute_force(texts, 3, 80)
    assert len(set(roots)) > 200
    assert [rows[i] for i in range(len(texts))] == roots


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


# -- sharding ----------------------------------------------------------------------


def test_shards_are_even_and_numbered(spark, tmp_path):
    docs = documents(spark, [" ".join(prose(i, 1 + i % 90)) for i in range(900)] + ODD)
    records = sharding.measured(docs.union(docs.where("doc_id < 5"))).cache()
    rows = sharding.shard(records, 6, str(tmp_path)).collect()
    assert len(rows) == 905 + len(ODD)
    loads, places = Counter(), defaultdict(list)
    for r in rows:
        loads[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert max(loads.values()) - min(loads.values()) <= max(r.size for r in rows)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shard(records.where("false"), 6, str(tmp_path / "none")).count() == 0


def test_growth_edits_the_stored_map(spark, tmp_path):
    docs = documents(spark, [" ".join(prose(i, 1 + i % 90)) for i in range(1200)])
    records = sharding.measured(docs).cache()
    first = {r.doc_id: r.shard for r in sharding.shard(records.where("doc_id < 1000"), 6, str(tmp_path / "m")).collect()}
    grown = sharding.shard(records, 7, str(tmp_path / "m")).collect()
    assert sharding.newest_map(spark, str(tmp_path / "m"))[0] == 2
    moved = [r for r in grown if first.get(r.doc_id, r.shard) != r.shard]
    assert len(grown) == 1200 and 0 < len(moved) < 0.35 * 1200
    loads = Counter()
    for r in grown:
        loads[r.shard] += r.size
    assert set(loads) == set(range(7)) and max(loads.values()) - min(loads.values()) <= 2 * max(r.size for r in grown)
    assert {r.version for r in spark.read.parquet(str(tmp_path / "m")).collect()} == {1, 2}


def test_rebalancing_moves_few_slots():
    rng = np.random.default_rng(1)
    sums = [(slot, int(size), 1) for slot, size in enumerate(rng.integers(500, 1500, 4000))]
    before = sharding.spread(sums, 20)
    after = sharding.rebalance(sums, before, 21)
    moved = sum(size for slot, size, _ in sums if before[slot] != after[slot])
    total = sum(size for _, size, _ in sums)
    loads = Counter()
    for slot, size, _ in sums:
        loads[after[slot]] += size
    assert moved <= 1.02 * total / 21
    assert max(loads.values()) - min(loads.values()) <= 1500
    assert sharding.rebalance(sums, after, 21) == after


# -- secrets -----------------------------------------------------------------------


def test_overlapping_candidates_are_one_and_training_sees_whole_texts():
    text = 'password = "abcdefgh12345678ijkl!x9"'  # made up
    assert [text[a:b] for a, b in secrets.candidate_spans(text)] == ["abcdefgh12345678ijkl!x9"]
    far = "word " * 500 + text + " word" * 500
    assert text in secrets.surroundings(far) and len(secrets.surroundings(far)) < 300
    assert secrets.surroundings("nothing here") == ""


def test_assigned_values_are_candidates():
    # made-up passwords and keys
    values = {
        "password: hunter2": "hunter2",
        'db_password = "p@ss w!rd"': "p@ss w!rd",
        "API_KEY=abc123def456ghi789": "abc123def456ghi789",
        "{'secret_key': 'onlyletters'}": "onlyletters",
        "pwd=20482048, user=me": "20482048",
        "Authorization: Bearer aaaa.bbbb": "aaaa.bbbb",
        "id=0a1b2c3d4e5f6a7b==": "0a1b2c3d4e5f6a7b==",
    }
    for text, value in values.items():
        assert [text[a:b] for a, b in secrets.candidate_spans(text)] == [value]


def test_forest_removes_false_positives(spark):
    # made-up tokens, checksums and paths
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    shapes = ['api token = "{}" for', "commit {} of today", "see /assets/{}.js and", "sha1 checksum: {} ok"]
    rows = [(i, f"the words before {shapes[i % 4].format(token(i))} the words after", int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, is_secret int")
    model, dictionary = secrets.train(table.where("doc_id < 400"))
    held = secrets.scan(table.where("doc_id >= 400"), model, dictionary).collect()
    assert len(held) == 200
    assert sum(r.is_secret == (r.doc_id % 4 == 0) for r in held) >= 196
    assert secrets.scan(documents(spark, ODD), model, dictionary).count() == 0
    for few in (table.where("is_secret = 1"), table.where("false")):
        untrained = secrets.scan(table.limit(9), *secrets.train(few)).collect()
        assert [(r.probability, r.is_secret) for r in untrained] == [(None, True)] * 9


# -- mixing ------------------------------------------------------------------------


def reshared(sizes, weights, share, epochs):
    """Targets by handing out the excess over and over."""
    target, left, free = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), {s for s in sizes if sizes[s] and weights[s]}
    while left > 1e-9 and free:
        total = sum(weights[s] for s in free)
        for s in free:
            target[s] += left * weights[s] / total
        left = sum(max(0, target[s] - epochs * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= epochs * sizes[s]:
                target[s] = float(epochs * sizes[s])
                free.discard(s)
    return target


def test_mix_meets_reshared_targets(spark):
    sources = ["big"] * 300 + ["mid"] * 60 + ["small"] * 5 + [None] * 40 + ["void"] * 3
    rows = [(i, s, 0 if s == "void" else 1 + i * 7 % 50, "x") for i, s in enumerate(sources)] + [(999, "void", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size int, target string").drop("target")
    weights = {"big": 1, "mid": 3, "small": 2, None: 2, "void": 1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    mixed = mixing.mix(docs, table, share=1.5, most_epochs=2).collect()
    assert len(mixed) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = reshared(sizes, weights, 1.5, 2)
    for r in mixed:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    again = mixing.mix(docs.repartition(7), table, share=1.5, most_epochs=2).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in mixed}
    assert mixing.mix(docs.where("false"), table, 1.5, 2).count() == 0

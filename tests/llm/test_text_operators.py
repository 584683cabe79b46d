"""Operators on texts against brute-force versions, on small rows made up here, odd ones included."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tableprism.llm import chat_format, decontamination, jaccard_join, line_dedup, mixing, repeated_passages, secret_scan, toxicity

DOCS = "doc_id long, text string, source string, line int, row int, h string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: near and exact copies, shared passages, blank, null and one long text; clashing column names."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.randint(1, 160))] for _ in range(25)]
    texts = []
    for _ in range(240):
        w = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 3, 12])):
            w[rng.randrange(len(w))] = rng.choice(words)
        texts.append("".join(x + rng.choice("    \n") for x in w))
    texts += [None, "", " \n\t", "One", "one", "a b c", "x" * 49, "x" * 50, "x" * 300, " ".join(rng.choice(words) for _ in range(20_000))]
    return spark.createDataFrame([(i, t, rng.choice(["a", "b", "B", None]), 1, 2, "h") for i, t in enumerate(texts)], DOCS).repartition(3)


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 50)])
def test_jaccard_components(docs, words, percent):
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))
        sets[r.doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    roots = components(sets, links)
    got = {tuple(r) for r in jaccard_join.jaccard_components(docs, words, percent).collect()}
    assert got == {(i, len(s), roots[i]) for i, s in sets.items()} and len(set(roots.values())) < len(roots)


def test_stages_tell_texts_with_one_id_apart(spark, tmp_path):
    # Made-up texts; ids 2 and 3 repeat.
    one, two, three = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    rows = spark.createDataFrame([(1, one), (2, one), (2, two), (3, three), (3, three), (4, None)], "doc_id long, text string")
    assert Counter(map(tuple, corpus_pipeline.drop_near_copies(spark, rows, "").collect())) == Counter([(1, one), (2, two), (3, three), (4, None)])
    spark.createDataFrame([(1, one)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert Counter(map(tuple, corpus_pipeline.drop_contaminated(spark, rows, str(tmp_path)).collect())) == Counter([(2, two), (3, three), (3, three), (4, None)])


def test_blocks_of_one_cluster_find_the_same_links(docs, monkeypatch):
    want = {tuple(r) for r in jaccard_join.jaccard_components(docs).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 3)
    assert {tuple(r) for r in jaccard_join.jaccard_components(docs).collect()} == want


def test_repeated_passages(docs):
    first, want = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        gone, own = bytearray(len(data)), set()
        for i in range(len(data) - 49):
            if data[i:i + 50] in first:
                gone[i:i + 50] = b"\1" * 50
            own.add(data[i:i + 50])
        first |= own
        want[r.doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000


def test_decontamination(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(texts[0].split()[:25]).upper().replace("É", "é")), (2, texts[3]), (3, "one"), (4, None), (5, " ,. "), (2, texts[3])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, t in items:
        w = pattern.findall(lower(t))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + min(10, len(w))])].add(str(i))
    want = {}
    for d, t in texts.items():
        w, hit, found = pattern.findall(lower(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        want[d] = (len(w), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in decontamination.decontaminate(docs, bench).collect()} == want
    assert all(r.n_hit == 0 for r in decontamination.decontaminate(docs, bench.limit(0)).collect())


def test_benchmark_is_not_gathered_in_one_task(spark, docs, monkeypatch):
    texts = docs.where("doc_id < 40").select(docs.doc_id.alias("item_id"), "text")
    listed = texts.select("item_id", decontamination.words("text").alias("w"))
    counts = spark.createDataFrame([("a", 1)], "word string, documents long")
    assert "SinglePartition" not in decontamination._anchors(listed, counts, 10)._jdf.queryExecution().toString()
    want = sorted(map(tuple, decontamination.decontaminate(docs, texts).collect()))
    monkeypatch.setattr(decontamination, "ANCHORS_AT_ONCE", 150)
    assert sorted(map(tuple, decontamination.decontaminate(docs, texts).collect())) == want


def test_line_dedup(spark, docs):
    rows = line_dedup.dedup_lines(docs).collect()
    seen = Counter(n for r in rows for line in (r.text or "").split("\n") if len(n := tuple(re.findall(r"[^\W_]+", lower(line)))) > 1)
    assert len(rows) == docs.count() and max(seen.values()) == 1
    # Made-up lines: the second differs from the first in one letter of one word.
    long = " ".join(f"word{i}" for i in range(60))
    near = spark.createDataFrame([(1, f"alpha beta\n{long}"), (2, f"{long} \nother line here"), (3, None), (4, long.upper() + "!")], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_removed) for r in line_dedup.dedup_lines(near).collect()} == {
        1: (f"alpha beta\n{long}", 0), 2: ("other line here", 1), 3: (None, 0), 4: ("", 1)}


def test_repeated_lines_without_spaces_go(spark):
    # Made-up texts; the first line is one word as far as spaces tell.
    line = "今天天气很好我们去公园散步"
    rows = spark.createDataFrame([(1, f"{line}\nyes"), (2, f"yes\n{line}"), (3, "公园"), (4, "公园")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()} == {1: f"{line}\nyes", 2: "yes", 3: "公园", 4: "公园"}


def test_lines_meet_whatever_else_there_is(spark):
    from pyspark.sql import functions as F
    rng = random.Random(3)
    pairs = []
    for bits in [4] * 60 + [8] * 60:
        a = rng.getrandbits(64)
        pairs.append((bits, *(x - (1 << 64) if x >> 63 else x for x in (a, a ^ sum(1 << b for b in rng.sample(range(64), bits))))))
    keys = spark.createDataFrame(pairs, "bits int, a long, b long").select(
        "bits", "a", "b", F.arrays_overlap(line_dedup.block_keys(F.col("a")), line_dedup.block_keys(F.col("b"))).alias("meet")).collect()
    assert all(r.meet for r in keys if r.bits == 4)
    hashes = np.array([x for r in keys for x in (r.a, r.b)] + [rng.getrandbits(63) for _ in range(100_000)], np.int64).view(np.uint64)
    found = {int(x) for mask in line_dedup.block_masks() for x in line_dedup.near_hashes(hashes, mask).view(np.int64)}
    assert found == {x for r in keys if r.meet for x in (r.a, r.b)}


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken = Counter()
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        assert r.taken == r.copies * r.size <= 3 * r.size
    targets = {source[r.doc_id]: r.target for r in rows}
    assert abs(sum(targets.values()) - sum(r.size for r in rows)) < 1e-3
    assert all(t <= 3 * r.source_size + 1e-6 for r in rows for t in [r.target])
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))


def test_mix_fills_targets_beside_a_very_long_document(spark):
    from pyspark.sql import functions as F
    # Made-up sources, each with one document that is longer than all its others together.
    rows = spark.range(12 * 1501).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', if(id % 1501 = 0, 50000, 30))").alias("text"),
                                         F.format_string("s%02d", F.floor(F.col("id") / 1501)).alias("source"))
    got = mixing.mix_sources(rows, weights=(1, 2)).collect()
    taken, left, target = Counter(), defaultdict(list), {}
    for r in got:
        source = r.doc_id // 1501
        taken[source] += r.taken
        target[source] = r.target
        if r.copies < r.target / r.source_size:
            left[source].append(r.size)
    assert len(target) == 12 and all(taken[s] <= target[s] + 1e-3 for s in target)
    assert all(size > target[s] - taken[s] for s in target for size in left[s])


def test_preferred_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    rows = mixing.mix_sources(even, preference=F.when(F.col("doc_id") % 4 < 2, 3.0).otherwise(1.0)).collect()
    liked = sum(r.taken for r in rows if r.doc_id % 4 < 2)
    assert 2.3 < liked / (sum(r.taken for r in rows) - liked) < 3.7


def test_secrets(spark):
    # Credentials below are made up for the test.
    key = "AKIA" + "Q7" * 8
    weak = "Ab3/" * 10
    texts = [f"é api_key = 'abcdefghijkl' {key} {weak} https://host.example/x", f"nothing near {weak} here", "token:secret:abcdefghijklmnop", None, "",
             "PASSWORD=" + "x" * 11, "deadbeef" * 3, key + " " * 500 + weak]
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    at = texts[0].index
    assert rows[0].spans == f"assign:2:{at(key) - 2},access:{at(key)}:{at(weak) - 1},key:{at(weak)}:{at(' https')},endpoint:{at('https')}:{len(texts[0])}"
    assert [rows[i].spans for i in range(1, 8)] == ["", "", "", "", "", "hex:0:24", "access:0:20"]
    assert rows[0].base_sha256 == hashlib.sha256(",".join(rows[0].spans.split(",")[:2]).encode()).hexdigest()


def test_conversations_read_back(spark):
    # Made-up turns whose texts imitate the template's control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\</s>\\[INST]\\"), (2, 0, "assistant", None), (2, 0, "we[INST]ird", "<<END>>"),
             (3, 0, None, ""), (None, None, "user", "x"), (4, 1, "assistant", "second"), (4, 0, "user", "first\n")]
    rows = {r.conv_id: r for r in chat_format.read_formatted(chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    for conv, row in rows.items():
        want = sorted((t or 0, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [(t.role, t.text, t.learnt) for t in row.turns] == [(r, x, r == "assistant") for _, r, x in want]
    assert {c: r.valid_order for c, r in rows.items()} == {1: True, 2: False, 3: False, None: True, 4: True}


def test_toxicity_on_held_out_documents(spark):
    # Made-up vocabulary: two invented insults stand for toxic words.
    rng = random.Random(1)
    plain = [f"w{i}" for i in range(300)]

    def text(bad):
        w = [rng.choice(plain) for _ in range(rng.randint(5, 80))]
        for _ in range(bad * rng.randint(1, 3)):
            w.insert(rng.randrange(len(w)), rng.choice(["Blarghead", "snorfling"]))
        return " ".join(w)
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    learnt = spark.createDataFrame(rows[:600] + rows[:3] + [(-3, None, 1), (-4, "x", None), (-5, "w1 " * 40_000, 0)], "doc_id long, text string, toxic int")
    tagger = toxicity.fit_tagger(learnt.drop("toxic"), learnt.drop("text").distinct())
    tests = rows[600:] + [(-1, None, 0), (-2, "", 0), (-6, "İİİ w1 " * 9 + "Blarghead", 1)]
    scored = toxicity.score_toxicity(spark.createDataFrame([r[:2] for r in tests], "doc_id long, text string"), tagger).collect()
    truth = {i: (t, y) for i, t, y in tests}
    assert sum((r.score >= 0.3) == truth[r.doc_id][1] for r in scored) >= 0.98 * len(tests)
    assert {truth[r.doc_id][0][s.start:s.end].lower() for r in scored for s in r.spans} == {"blarghead", "snorfling"}


def test_marginals_match_all_taggings():
    """The chance of a toxic token, summed over every way to tag a short text."""
    rng = np.random.default_rng(3)
    for _ in range(30):
        n, weights = int(rng.integers(1, 8)), tuple(rng.normal(0, 1.5, 5))
        places = sorted(rng.choice(n, int(rng.integers(1, n + 1)), replace=False).tolist())
        values = rng.uniform(0.1, 4, len(places)).tolist()
        base, slope, m01, m10, m11 = weights
        value, total, toxic = dict(zip(places, values)), 0.0, np.zeros(n)
        for tags in range(2**n):
            t = [tags >> i & 1 for i in range(n)]
            score = sum(x * (base + slope * value.get(i, 0.0)) for i, x in enumerate(t))
            score += sum({(0, 1): m01, (1, 0): m10, (1, 1): m11}.get((a, b), 0.0) for a, b in zip([0, *t], t))
            total += np.exp(score)
            toxic += np.exp(score) * np.array(t)
        assert np.allclose(toxicity.Tagger({}, weights).marginals(places, values, n), (toxic / total)[places])


def test_bound_of_the_edit_distance():
    def distance(x, y):
        row = list(range(len(y) + 1))
        for i, c in enumerate(x, 1):
            last, row = row, [i]
            for j, d in enumerate(y, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
        return row[-1]

    rng = random.Random(5)
    texts = [" ".join(rng.choices(["", "a", "bc", "def", "é"], k=rng.randrange(8))) for _ in range(60)]
    assert all(line_dedup.edits_at_most(x, y) >= distance(x, y) for x in texts for y in texts)
    words = [f"w{i}" for i in range(200)]
    changed = [*words[:50], "other", *words[51:120], *words[123:]]
    assert line_dedup.edits_at_most(" ".join(words), " ".join(changed)) == len("other ") + len("w120 w121 w122 ")


def test_lines_with_one_changed_word_are_found(spark):
    """Made-up lines of each length against all pairs: those with an edit similarity of 0.8 are nearly all found."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    rows = []
    for i in range(600):
        line = [rng.choice(words) for _ in range(rng.choice([7, 14, 30, 70]))]
        changed = list(line)
        changed[rng.randrange(len(line))] = rng.choice(words)
        rows += [(i, " ".join(line), len(line)), (10_000 + i, " ".join(changed), len(line))]
    docs = spark.createDataFrame([(i, t, n, "h") for i, t, n in rows], "doc_id long, text string, gone long, h string")
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert all(r.h == "h" for r in got.values()) and not any(got[i].n_removed for i in range(600))
    for n in (14, 30, 70):
        found = [got[i].n_removed for i, _, size in rows if size == n and i >= 10_000]
        assert sum(found) >= 0.9 * len(found)


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    """All five stages on small tables; a made-up insult marks toxic texts."""
    plain = [r.text for r in docs.collect()][:60]
    rng = random.Random(9)

    def some():
        return " ".join("".join(rng.choices("aeioubcdfg", k=6)) for _ in range(60))

    rows = [(i, some() + (" snorfling" if i % 4 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(160)]
    rows += [(1000 + i, rows[i][1] + " extra", "en", "s0", 1) for i in (1, 2, 3)] + [(2000, None, None, None, None), rows[5], rows[5]]
    names = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    leaked = rows[7][1].split()
    spark.createDataFrame([("b1", " ".join(leaked[5:25])), ("b2", plain[0])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in mixed]
    assert len(ids) == len(set(ids)) and not any(i % 4 == 0 or i >= 1000 or i == 7 for i in ids)
    assert len(ids) > 40 and all(r.text == rows[r.doc_id][1] and 1 <= r.copies <= 3 for r in mixed)


def test_repeated_rows_do_not_swell_the_mix(spark):
    rows = [(i % 50, "w " * 20, "en", "ab"[i % 2], 40) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = sum(20 * r.copies for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert 0.9 * 4000 <= taken <= 4000

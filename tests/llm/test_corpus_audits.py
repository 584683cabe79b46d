"""Source divergence, centroid clustering and personal data against brute-force versions, on rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from tableprism.llm import centroid_clustering, personal_data, source_divergence


def distances(rows, min_docs, top):
    """The divergence report in plain Python, with a row for every term of every source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(ranked)}
    return out


def test_divergence_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 2)  # several blocks of sources per term
    rng = random.Random(3)
    words = ["Aß", "the", "THE", "of", "é", "x1y", "don't", "z\x00q", *("w" + "abcdefgh"[i % 8] * (i // 8 + 1) for i in range(40))]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "ç", None]), "x", 1) for _ in range(160)]
    rows += [(None, "en", "silent", "x", 1), ("", "xx", "alone", "x", 1), ("12 34", "xx", "also", "x", 1), ("rare " * 9, "en", "a", "x", 1)] + rows[:3]
    df = spark.createDataFrame(rows, "text string, lang string, source string, term string, n int").repartition(5)
    got = [tuple(r) for r in source_divergence.divergence_report(df, 10, 4).collect()]
    assert set(got) == distances(rows, 10, 4) and len(got) == len(set(got))
    assert source_divergence.divergence_report(df.limit(0)).isEmpty()


def test_long_text_is_counted_in_slices(monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 10)
    text = "one Two, THREE three\tvery_long " * 50
    assert source_divergence.term_counts(text.encode()) == Counter(w.encode() for w in re.findall("[a-z]+", text.lower()))
    assert source_divergence.term_counts(b"") == Counter()


def test_clusters_match_all_comparisons(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((9, 6))
    rows = [(i, (centres[i % 9] + 0.2 * rng.standard_normal(6)).tolist(), 7) for i in range(300)]
    rows += rows[:5] + [(400 + i, v, 7) for i, v in enumerate([None, [], [1.0] * 5, [None] * 6, [math.nan] * 6, [math.inf] * 6, [1e300] * 6, [0.0] * 6, [0.0] * 6])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = sorted(tuple(r) for r in centroid_clustering.cluster_vectors(vectors, k=12, rounds=3, dims=6, seed=5).collect())
    kept = [(i, v) for i, v, _ in rows if v and len(v) == 6 and all(x is not None and abs(x) < 1e9 for x in v)]
    x = np.array([[math.floor(256 * c) for c in v] for _, v in kept])
    order = sorted(range(len(kept)), key=lambda j: (hashlib.sha256(f"5:{kept[j][0]}".encode()).hexdigest(), x[j].tolist()))
    c = x[order[:12]]
    for last in (False, False, False, True):
        far = ((x[:, None] - c) ** 2).sum(2)
        near = far.argmin(1)
        if not last:
            c = np.array([x[near == j].sum(0) // (near == j).sum() if (near == j).any() else c[j] for j in range(12)])
    least = far.min(1)
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in c.tolist()]
    assert got == sorted((kept[j][0], int(near[j]), int(least[j]), int(least[near == near[j]].sum()), int(least.sum()), digest[near[j]]) for j in range(len(x)))
    assert centroid_clustering.cluster_vectors(vectors.limit(0), dims=6).isEmpty()


def test_bounds_leave_out_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-2000, 2000, (40, 64))
    x = centroids[rng.integers(0, 40, 3000)] + rng.integers(-100, 100, (3000, 64))
    simplex = centroid_clustering.Simplex(centroids)
    numbers, least, compared = centroid_clustering.nearest(x, simplex.project(x), centroids, simplex.project(centroids))
    far = ((x[:, None] - centroids) ** 2).sum(2)
    assert (numbers == far.argmin(1)).all() and (least == far.min(1)).all()
    assert compared < 0.2 * far.size
    flat = centroid_clustering.Simplex(np.ones((5, 3), np.int64))  # equal candidates span nothing
    assert len(flat.pivots) == 1 and flat.project(np.array([[1, 1, 3]])).tolist() == [[2.0]]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_match_plain_patterns():
    rng = random.Random(6)
    pieces = ["a", "B.c", "@", ".", "-", "+", "%", " ", "\n", "é", "1", "23", "255", "256", "0", "(", ")", "4111 1111 1111 1111", "+44 20 7946 0958", "x@y.z", "10.0.0.7"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(4000)]
    for text in texts:
        want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.base_spans(text) == want, text
    for long in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1" * 150_000, "a." * 150_000 + "@"):
        personal_data.base_spans(long)  # linear time, or this test never ends


def test_revealing_terms_are_found_and_copies_prove_nothing(spark):
    """Made-up people: the unusual word near one address in unlike texts gives it away; words of copied texts do not."""
    rng = random.Random(8)
    common = ["".join(rng.choices("bcdfglmnrst", k=2)) + v + "n" for v in "aeiou" for _ in range(60)]

    def some(n):
        return " ".join(rng.choices(common, k=n))

    texts = [f"{some(15)} Zorvany zorv@mail.example {some(15)}" for _ in range(6)] + [f"{some(20)} ZORVANY {some(5)}"]
    copy = some(12)
    texts += [f"{copy} quelbix +1 (386) 555-3733 {copy} {some(1)}" for _ in range(12)]
    texts += [some(30) for _ in range(300)] + [None, "", "İİ Zorvany"]
    docs = spark.createDataFrame([(i, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, found string").repartition(4)
    assert [r.term for r in personal_data.revealing_terms(docs).collect()] == ["zorvany"]
    got = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    for i, text in enumerate(texts):
        marked = [(s.kind in personal_data.KINDS, text[s.start:s.end].lower()) for s in got[i].found]
        names = re.findall("zorvany", text or "", re.I)
        base = [(True, text[s:e].lower()) for _, s, e in personal_data.base_spans(text or "")]
        assert marked == base + [(False, "zorvany")] * len(names)
        assert (got[i].text is None) == (text is None) and not re.search("zorv|555", got[i].text or "", re.I)
    assert personal_data.find_personal_data(docs.limit(0)).isEmpty()


def test_redacted_spans_may_overlap():
    assert personal_data.redacted("call +1 22 33, Ann x", [("card", 6, 13), ("phone", 5, 13), ("generalise", 15, 18), ("remove", 19, 20)]) == "call [phone], [name] "

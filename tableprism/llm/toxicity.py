"""Score documents for toxicity with a linear-chain conditional random field over their words.

Only documents carry labels, so words are labelled first: a word, or the beginning of one, that occurs
in toxic training documents far more often than in clean ones is evidence, and evidence inside a
toxic document is a toxic token. The field learns from these labelled tokens how evidence and
neighbouring tokens decide. Forward-backward marginals then give the offending words of any text and
its score. Stretches of words without evidence behave alike, so the chain crosses them in one step.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.llm.joins import likely_partners
from tableprism.llm.shingles import mix, shingle_sets
from tableprism.session import materialize

TOXIC_SAMPLE, CLEAN_SAMPLE = 4_000, 12_000  # most training documents of each label
SAMPLE_PARTS = 24
LONGEST_STRETCH = 50_000  # characters of a text that training uses
MOST_FEATURES = 20_000
SIGNIFICANT = 20.0  # least G statistic of evidence
LEAST_ODDS = 3.5  # least logarithm of its odds
CHAIN_SAMPLE = {1: 1_500, 0: 6_000}  # most training sequences of each label
STRETCH = 48  # words of a training sequence
MEMORY = 300_000  # words without evidence that a task remembers
WORD = re.compile(r"[^\W_]+")
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
FEATURES_SCHEMA = "feature string, toxic long, clean long"


def features(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 6 characters, marked by a trailing hyphen."""
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n)]


@dataclass(frozen=True)
class Tagger:
    """Evidence by feature, and the chain: log weights of a toxic token (base, per unit of evidence) and of moves 01, 10, 11."""
    evidence: dict[str, float]
    weights: tuple[float, float, float, float, float]

    def of(self, word: str) -> float:
        return max(self.evidence.get(f, 0.0) for f in features(word))

    def marginals(self, places: list[int], values: list[float], n: int) -> list[float]:
        """Probability of a toxic token at each of the ``places`` that have evidence, in a text of ``n`` words."""
        base, slope, m01, m10, m11 = self.weights
        plain = np.exp(np.array([[0.0, m01 + base], [m10, m11 + base]]))
        own, basis = np.linalg.eig(plain)
        back = np.linalg.inv(basis)
        own = own / own.max()

        def across(k: int) -> np.ndarray:
            return (basis * own**k) @ back

        gains = [np.array([1.0, math.exp(min(slope * v, 60.0))]) for v in values]
        forward, at, ahead = [], -1, np.array([1.0, 0.0])  # as if a clean token came first
        for place, gain in zip(places, gains):
            ahead = ahead @ across(place - at) * gain
            ahead = ahead / ahead.sum()
            forward.append(ahead)
            at = place
        out, behind, at = [], np.ones(2), n - 1
        for place, gain, ahead in zip(reversed(places), reversed(gains), reversed(forward)):
            behind = across(at - place) @ behind
            both = ahead * behind
            out.append(float(both[1] / both.sum()))
            behind, at = behind * gain / behind.max(), place
        return out[::-1]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the least hash of its word triples, which most near-copies of it share."""
    for batch in batches:
        least = [int(mix(g[:1]).view(np.int64)[0]) if len(g) else 0 for g in shingle_sets(batch.column(2), 3)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(least, pa.int64())], names=["doc", "code", "h"])


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(toxic, text)`` of a bounded sample of each label, the same in every run.

    Near-copies count about once: otherwise every word of a much-copied toxic text would look toxic. Of a very
    long text a stretch of ``LONGEST_STRETCH`` characters is used. Texts are chosen by their fingerprints, and
    only the chosen ones, whose number is bounded, are fetched.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("marked"), F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("code"), "text").where(F.length("text") > 0)
    prints = likely_partners(texts, marks, "doc", "marked").mapInArrow(_fingerprints, "doc long, code long, h long")
    once = materialize(prints.join(marks, F.col("doc") == F.col("marked")).groupBy("toxic", "h").agg(F.min(F.struct("doc", "code")).alias("at")), "labelled")
    picked = [once.where(F.col("toxic") == y).orderBy("h").limit(n) for y, n in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    chosen = materialize(picked[0].unionByName(picked[1]).select("toxic", "h", F.col("at.doc").alias("doc"), F.col("at.code").alias("code")), "chosen")
    start = F.pmod(F.col("h"), F.greatest(F.length("text") - LONGEST_STRETCH, F.lit(0)) + 1).cast("int") + 1
    found = texts.join(F.broadcast(chosen), ["doc", "code"]).select("toxic", "h", F.substring(F.col("text"), start, F.lit(LONGEST_STRETCH)).alias("text"))
    return found.groupBy("toxic", "h").agg(F.min("text").alias("text")).repartition(SAMPLE_PARTS)


def _count_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts = (Counter(), Counter())
        for text, toxic in zip(frame.text, frame.toxic):
            counts[toxic].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
        names = list(counts[0] | counts[1])
        yield pd.DataFrame({"feature": names, "toxic": [counts[1][f] for f in names], "clean": [counts[0][f] for f in names]})


def _stretches(evidence: dict[str, float]):
    """Labelled token sequences: from each document the stretch after its first evidence, or its beginning."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(evidence, (0.0,) * 5)
        of = lru_cache(MEMORY)(tagger.of)
        for frame in frames:
            out = []
            for text, toxic in zip(frame.text, frame.toxic):
                found = [of(w) for w in WORD.findall(text.lower())]
                start = max(0, next((i for i, v in enumerate(found) if v), 0) - 5)
                out.append((found[start : start + STRETCH], int(toxic)))
            yield pd.DataFrame(out, columns=["found", "toxic"])
    return run


def fit_chain(found: np.ndarray, toxic: np.ndarray, steps: int = 150) -> tuple[float, ...]:
    """Maximise the conditional likelihood of the token labels by gradient ascent.

    ``found`` holds the evidence of each token (rows are sequences, NaN fills short ones), ``toxic``
    the token labels.
    """
    there = ~np.isnan(found)
    x, y = np.nan_to_num(found), toxic & there
    n, length = x.shape
    before = np.c_[np.zeros((n, 1), bool), y[:, :-1]]
    seen = np.array([y.sum(), (y * x).sum(), (y & ~before).sum(), (there & ~y & before).sum(), (y & before).sum()], float)
    w, first, second = np.array([-2.0, 1.0, 0.0, 0.0, 0.0]), np.zeros(5), np.zeros(5)
    for step in range(1, steps + 1):
        move = np.exp(np.array([[0.0, w[2]], [w[3], w[4]]]))
        gain = np.stack([np.ones_like(x), np.exp(np.clip(w[0] + w[1] * x, -30, 30))], 2)
        ahead = np.zeros((length + 1, n, 2))
        ahead[0, :, 0] = 1
        for t in range(length):
            a = ahead[t] @ move * gain[:, t]
            ahead[t + 1] = np.where(there[:, t, None], a / a.sum(1, keepdims=True), ahead[t])
        expected, behind = np.zeros(5), np.ones((n, 2))
        for t in range(length - 1, -1, -1):
            pair = ahead[t][:, :, None] * move * (gain[:, t] * behind)[:, None, :]
            pair = pair / pair.sum((1, 2), keepdims=True) * there[:, t, None, None]
            p = pair[:, :, 1].sum(1)
            expected += [p.sum(), (p * x[:, t]).sum(), pair[:, 0, 1].sum(), pair[:, 1, 0].sum(), pair[:, 1, 1].sum()]
            b = (gain[:, t] * behind) @ move.T
            behind = np.where(there[:, t, None], b / b.sum(1, keepdims=True), behind)
        slope = (seen - expected) / n - 0.002 * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w = w + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return tuple(map(float, w))


def fit_tagger(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Learn from ``text`` of ``docs`` and ``toxic`` of ``labels`` (1 or 0; other values are ignored) with equal ``doc_id``.

    Uses a bounded sample: at most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` documents. Without both labels every text scores 0.
    """
    sample = materialize(_sample(docs, labels), "training")
    total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return Tagger({}, (-5.0, 1.0, 0.0, 0.0, 0.0))
    share = total[1] / (total[0] + total[1])
    counts = sample.select("text", "toxic").mapInPandas(_count_features, FEATURES_SCHEMA).groupBy("feature").agg(
        F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a >= 3")

    def part(n: str, p: float) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("a") + F.col("b")) * p))).otherwise(0.0)

    odds = F.log((F.col("a") + 0.5) / (F.col("b") + 1.5) * ((1 - share) / share))
    strong = counts.select("feature", odds.alias("odds"), (2 * (part("a", share) + part("b", 1 - share))).alias("g")).where(
        (F.col("g") >= SIGNIFICANT) & (F.col("odds") >= LEAST_ODDS)).orderBy(F.desc("g"), "feature").limit(MOST_FEATURES)
    evidence = {r.feature: r.odds for r in strong.collect()}
    rows = sample.select("text", "toxic").mapInPandas(_stretches(evidence), "found array<double>, toxic int").collect()
    rows = [r for y, n in CHAIN_SAMPLE.items() for r in [x for x in rows if x.toxic == y][:n]]
    found = np.full((len(rows), STRETCH), np.nan)
    for i, r in enumerate(rows):
        found[i, : len(r.found)] = r.found
    toxic = np.array([r.toxic for r in rows], bool)[:, None] & (np.nan_to_num(found) > 0)
    return Tagger(evidence, fit_chain(found, toxic))


class _Judge:
    """Scores texts one by one and remembers words between them."""

    def __init__(self, tagger: Tagger):
        self.tagger, self.plain, self.known = tagger, set(), {}

    def __call__(self, text: str | None) -> tuple[float, list[dict]]:
        lower = (text or "").replace("İ", "i").lower()  # the one letter that grows when lower-cased, which would shift all places
        words = WORD.findall(lower)
        for w in set(words) - self.plain:
            if w not in self.known:
                value = self.tagger.of(w)
                if value:
                    self.known[w] = value
                else:
                    self.plain.add(w)
        if len(self.plain) > MEMORY:
            self.plain.clear()
        if self.known.keys().isdisjoint(words):
            return 0.0, []
        places = [i for i, w in enumerate(words) if w in self.known]
        chances = self.tagger.marginals(places, [self.known[words[i]] for i in places], len(words))
        bad = {i: p for i, p in zip(places, chances) if p >= 0.5}
        spans = [{"start": m.start(), "end": m.end(), "chance": bad[i]} for i, m in enumerate(WORD.finditer(lower)) if i in bad] if bad else []
        return 1 - math.prod(1 - p for p in chances), spans


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, spans)`` per row of ``docs``: the chance that any word is toxic, and the offending words.

    ``spans`` holds character offsets and chances. Null, empty and harmless texts score 0. Whole texts are
    read; repeated rows stay, other columns are ignored, and no rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(tagger)
        for batch in batches:
            scores, spans = zip(*map(judge, batch.column(1).to_pylist())) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, SPANS)], names=["doc_id", "score", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, score double, spans array<struct<start:long,end:long,chance:double>>")


def without_toxic(docs: DataFrame, tagger: Tagger, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(tagger)
        for batch in batches:
            yield batch.filter(pa.array([judge(t)[0] < threshold for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

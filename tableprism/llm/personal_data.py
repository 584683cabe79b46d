"""Find personal data in texts, and the terms that give it away although they name nobody.

Every e-mail address, IP address, card and phone number is a protected entity. Over the whole corpus, the
words around an entity are counted, and so are the documents that hold these words. The pointwise mutual
information of a word and an entity, as a share of the entity's own information, tells how much the word
discloses: 1 means that it occurs only next to this entity. Words above a threshold are generalised to
their class, those that disclose nearly all are removed, in every text where they occur.

Copies of one passage prove nothing about its words: contexts with the same least hash of a word pair count once,
and an entity whose contexts share most of their words is no evidence.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.session import materialize

KINDS = ("email", "ip", "card", "phone")
GENERALISE, REMOVE = 0.9, 0.97  # least disclosure of a generalised and of a removed term
LEAST_CONTEXTS = 3  # different contexts of an entity that a term must share
NEAR = 10  # words on each side of an entity that form its context
COPIED = 8  # words that more than half of an entity's contexts may share
REACH = 400  # characters on each side in which these words are looked for
CODES = 1 << 20  # size of the filter of term codes that tasks receive
HELD_TERMS = 400_000  # counters of a task before it sends them on

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of e-mail addresses, found from each @ outwards so that long texts take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in ``text``, by kind, then place; ends are exclusive."""
    found = [("email", *place) for place in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with spaces in place of the spans, so that all other places stay."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > at:
            parts += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join([*parts, text[at:]])


def words_of(text: str) -> set[str]:
    return {w.lower() for w in set(WORD.findall(text))}


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per entity in a text: its value, its nearby words, and a code that copies of the passage share."""
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            spans = base_spans(text or "")
            plain = blanked(text, spans) if spans else ""
            for kind, start, end in spans:
                entity = text[start:end].lower() if kind in ("email", "ip") else _digits(text[start:end])
                words = [w.lower() for w in WORD.findall(plain[max(0, start - REACH) : start])[-NEAR:] + WORD.findall(plain[end : end + REACH])[:NEAR]]
                rows.append((f"{kind}:{entity}", min((zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])), default=0), sorted(set(words))))
        entities, codes, words = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(entities, pa.string()), pa.array(codes, pa.int64()), pa.array(words, pa.list_(pa.string()))],
                                         names=["entity", "context", "words"])


def _code_filter(terms: DataFrame) -> bytes:
    """Which of ``CODES`` hash codes the terms have: a filter of fixed size, whatever their number."""
    wanted = bytearray(CODES)
    for r in terms.select(F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(CODES)).alias("code")).distinct().collect():
        wanted[r.code] = 1
    return bytes(wanted)


def _count_terms(wanted: bytes):
    """Number of documents that hold each term with a wanted code."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["term", "docs"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update([w for w in words_of(blanked(text or "", base_spans(text or ""))) if wanted[zlib.crc32(w.encode()) % CODES]])
                if len(held) > HELD_TERMS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()
    return run


def revealing_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(term, disclosure)`` of every lower-cased word that discloses a protected entity to ``GENERALISE`` or more."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    contexts = materialize(texts.mapInArrow(_contexts, "entity string, context long, words array<string>").groupBy("entity", "context").agg(
        F.min("words").alias("words")), "contexts")
    often = contexts.groupBy("entity").agg(F.count(F.lit(1)).alias("contexts")).where(F.col("contexts") >= LEAST_CONTEXTS)
    near = materialize(contexts.join(often, "entity").select("entity", "contexts", F.explode("words").alias("term")).groupBy("entity", "term").agg(
        F.first("contexts").alias("contexts"), F.count(F.lit(1)).alias("together")), "near-entities")
    copied = near.where("2 * together > contexts").groupBy("entity").count().where(F.col("count") > COPIED)
    near = materialize(near.where(F.col("together") >= LEAST_CONTEXTS).join(copied, "entity", "left_anti"), "revealing-candidates")
    if near.isEmpty():
        return near.select("term", F.lit(0.0).alias("disclosure"))
    counts = texts.mapInArrow(_count_terms(_code_filter(near)), "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    total = texts.count()
    disclosure = 1 + F.log(F.least(F.lit(1.0), F.col("together") / F.col("docs"))) / F.log(F.lit(float(total)) / F.col("contexts"))
    told = near.where(F.col("contexts") < total).join(counts, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    return materialize(told.where(F.col("disclosure") >= GENERALISE), "revealing-terms")


def _scan(wanted: bytes):
    """Personal data of each text, and the places of words with a wanted code, the word in place of the kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        any_wanted = any(wanted)
        for batch in batches:
            found, places = [], []
            for text in batch.column(1).to_pylist():
                spans = base_spans(text or "")
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                plain = blanked(text or "", spans) if any_wanted else ""
                likely = {w for w in words_of(plain) if wanted[zlib.crc32(w.encode()) % CODES]}
                places.append([{"kind": m[0].lower(), "start": m.start(), "end": m.end()} for m in WORD.finditer(plain) if m[0].lower() in likely] if likely else [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, SPANS), pa.array(places, SPANS)], names=[*batch.schema.names, "found", "places"])
    return run


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """``(doc_id, found)`` per row of ``docs``, and its ``text`` where asked for.

    ``found`` lists ``(kind, start, end)`` in characters, ends exclusive: first the personal data by kind
    (``KINDS``), then the terms to ``generalise`` and to ``remove``, each by place. Whole texts are read; null
    counts as empty, repeated rows and ids stay apart, other columns are ignored, and no rows give no rows.
    """
    terms = revealing_terms(docs, text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scanned = rows.mapInArrow(_scan(_code_filter(terms)), f"doc_id long, text string, found {SPANS_TYPE}, places {SPANS_TYPE}")
    scanned = materialize((scanned if with_text else scanned.drop("text")).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    kind = F.when(F.col("disclosure") >= REMOVE, F.lit("remove")).otherwise(F.lit("generalise"))
    marks = scanned.select("row", F.explode("places").alias("place")).join(terms.withColumnRenamed("term", "word"), F.col("place.kind") == F.col("word"))
    marks = marks.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(kind.alias("kind"), "place.start", "place.end"))).alias("marks"))
    found = F.concat("found", F.coalesce("marks", F.array().cast(SPANS_TYPE))).alias("found")
    return scanned.join(marks, "row", "left").select("doc_id", found, *(["text"] if with_text else []))


def redacted(text: str, found: list) -> str:
    """``text`` with every span replaced by its class in brackets; spans to remove leave nothing."""
    parts, at = [], 0
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= at:
            label = ("name" if text[start].isupper() else "word") if kind == "generalise" else kind
            parts += [text[at:start], "" if kind == "remove" else f"[{label}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, found)`` per row of ``docs``: the text without personal data and revealing terms. Null stays null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redacted(t, [tuple(s.values()) for s in f]) for t, f in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), batch.column(2)], names=["doc_id", "text", "found"])

    found = find_personal_data(docs, id_col, text_col, with_text=True)
    return found.select("doc_id", "text", "found").mapInArrow(run, f"doc_id long, text string, found {SPANS_TYPE}")

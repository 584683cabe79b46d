"""Find credentials in texts, and link weak candidates to an access identifier nearby.

Strong patterns (a secret assigned to a name, an access identifier, a long hexadecimal string) are
reported wherever they match. A bare 40-character key or an endpoint alone means nothing; it is
reported only within ``SCOPE`` characters of an access identifier, the part that completes it. The
parts of all documents meet in an interval join on (document, stretch of text). Everything runs in
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.session import materialize

SCOPE = 400
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# kind, pattern, least length of the match (of the value for assignments). Hexadecimal runs are bounded in the pattern itself.
STRONG = (("assign", ASSIGN, 12), ("access", ACCESS, 18), ("hex", r"[0-9a-f]{16,}", 16))
WEAK = (("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 40), ("endpoint", r"https?://[^\s\"'<>]+", 8))
KINDS = tuple(k for k, _, _ in STRONG + WEAK)


def _cut(kind: str, pattern: str, least: int, only_if: Column) -> Column:
    """The matches of one kind, each with the length of the text before it since the last match."""
    p, group = F.lit(pattern), F.lit(2 if kind == "assign" else 0)
    gaps, found = F.split("text", pattern, -1), F.regexp_extract_all("text", p, F.lit(0))
    values = F.regexp_extract_all("text", p, group) if kind == "assign" else found
    listed = F.zip_with(F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("chars"))), values, lambda x, v: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), x["gap"].alias("gap"), x["chars"].alias("chars"), (F.length(v) >= least).alias("real")))
    return F.when(only_if, F.filter(listed, lambda x: x["chars"].isNotNull())).otherwise(F.expr(
        "cast(array() as array<struct<kind:int,gap:int,chars:int,real:boolean>>)"))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(rows, spans)``: ``rows`` has ``row, doc_id`` of each document, ``spans`` has ``row, kind, start, end, strong``.

    Offsets count characters; ``end`` is exclusive. Matches of a kind are leftmost and do not overlap.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matches = [F.contains("text", F.lit("AKIA")) if k == "access" else F.rlike("text", F.lit(p)) for k, p, _ in STRONG]
    near = F.contains("text", F.lit("AKIA")) & F.rlike("text", F.lit("AKIA[A-Z0-9]{14}"))
    parts = F.concat(*(_cut(k, p, n, m) for (k, p, n), m in zip(STRONG, matches)),
                     *(_cut(k, p, n, near) for k, p, n in WEAK))
    kept = materialize(texts.select("row", "doc_id", parts.alias("parts")), "parts")
    placed = kept.select("row", F.posexplode("parts").alias("i", "part")).select("row", "i", "part.*").withColumn(
        "end", F.sum(F.col("gap") + F.col("chars")).over(Window.partitionBy("row", "kind").orderBy("i")))
    spans = placed.where("real").select("row", "kind", (F.col("end") - F.col("chars")).alias("start"), "end", (F.col("kind") < len(STRONG)).alias("strong"))
    return kept.select("row", "doc_id"), spans


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak spans with an access identifier at most ``scope`` characters away."""
    bucket = F.floor(F.col("start") / scope)
    anchors = spans.where(F.col("kind") == KINDS.index("access")).select(
        "row", F.col("start").alias("a"), F.col("end").alias("b"), F.explode(F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)).alias("bucket"))
    weak = spans.where("not strong").withColumn("bucket", F.explode(F.sequence(bucket, F.floor(F.col("end") / scope))))
    return weak.join(anchors, ["row", "bucket"]).where((F.col("start") - F.col("b") <= scope) & (F.col("a") - F.col("end") <= scope)).select(
        "row", "kind", "start", "end", "strong").distinct()


def scan_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, found)`` per row of ``docs``.

    ``found`` lists structs of start, kind and end; ``spans`` writes them as ``kind:start:end`` in
    order of start, then kind. ``base_sha256`` digests the strong ones alone. Null texts are empty;
    rows that repeat an id stay apart. Other columns are ignored.
    """
    rows, spans = find_spans(docs, id_col, text_col)
    spans = materialize(spans, "spans")
    found = spans.where("strong").unionByName(link_parts(spans, scope)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    names = F.array(*map(F.lit, KINDS))

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return rows.join(found, "row", "left").withColumn("found", F.coalesce("found", F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint>>)"))).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < len(STRONG))), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), "found")

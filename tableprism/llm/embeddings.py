"""Link near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors of cosine ``c`` are at a squared distance of ``2 - 2c``. After one rotation the coordinates are split
into blocks. If two vectors are close, then in some block their squared distance is within the block's share of that
budget. Each block is joined on its own: vectors are dealt out by a leading coordinate in strips as wide as the
block's radius, so partners lie in the same or the next strip, and long strips are cut into bounded chunks. Only
pairs within the block's share are candidates, and the exact cosine decides on each of them.

The rotation is fitted to a sample, so that the leading coordinates spread the vectors of a label widely. It
changes how many pairs are looked at, never which are linked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.llm.components import connected_components, spanning_links
from tableprism.session import materialize

BLOCK = 16
CHUNK = 1_000
SLACK = 1e-9  # rounding of a rotated distance
SAMPLE = 2_000  # vectors that a rotation is fitted to
PAIRS = 100_000  # cosines computed at once


def _blocks(size: int) -> list[slice]:
    return [slice(a, min(a + BLOCK, size)) for a in range(0, size, BLOCK)]


def _rotation(size: int, fitted: dict[int, np.ndarray]) -> np.ndarray:
    """The fitted rotation of vectors of this length, else a random one; the same in every task."""
    return fitted[size] if size in fitted else np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def fit_rotations(sample: pd.DataFrame) -> dict[int, np.ndarray]:
    """Rotations by vector length whose blocks begin with the directions in which vectors of one label differ most.

    Lengths with fewer sampled vectors than coordinates have none.
    """
    fitted = {}
    for size, some in sample.groupby(sample.embedding.map(len)):
        if len(some) >= size:
            unit = pd.DataFrame(_unit(np.array(some.embedding.tolist(), float)))
            within = unit - unit.groupby(some.label.to_numpy()).transform("mean")
            directions = np.linalg.eigh(within.T.to_numpy() @ within.to_numpy())[1][:, ::-1]
            starts = [part.start for part in _blocks(size)]
            fitted[size] = np.empty((size, size))
            fitted[size][:, starts + np.delete(np.arange(size), starts).tolist()] = directions
    return fitted


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _strips(budget: float, fitted: dict[int, np.ndarray]):
    """The strip of each vector in each block."""
    def run(frames):
        for frame in frames:
            out = []
            for size, some in frame.groupby(frame.embedding.map(len)):
                turned = _unit(np.array(some.embedding.tolist(), float)) @ _rotation(size, fitted)
                for k, part in enumerate(_blocks(size)):
                    width = np.sqrt(budget * (part.stop - part.start) / size) + SLACK
                    out.append(pd.DataFrame({"vec_id": some.vec_id, "label": some.label, "size": size, "block": k, "strip": np.floor(turned[:, part.start] / width).astype(int)}))
            if out:
                yield pd.concat(out)
    return run


def candidates(u: np.ndarray, v: np.ndarray, block: int, budget: float) -> np.ndarray:
    """Which pairs of rotated vectors are within this block's share of the budget, and of no earlier block's."""
    def near(part: slice) -> np.ndarray:
        p, q = u[:, part], v[:, part]
        return (p**2).sum(1)[:, None] + (q**2).sum(1)[None, :] - 2 * p @ q.T <= budget * (part.stop - part.start) / u.shape[1] + SLACK

    *earlier, own = _blocks(u.shape[1])[: block + 1]
    found = near(own)
    for part in earlier if found.any() else ():
        found &= ~near(part)
    return found


def _links(least: float, budget: float, fitted: dict[int, np.ndarray]):
    """Weighted number of links of each vector, and links that span the components, of two chunks."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (rows[rows.side == s] for s in (0, 1))
        block, same = int(rows.block.iloc[0]), bool(rows.same.iloc[0])
        b = a if same else b
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        x, y = (_unit(np.array(s.embedding.tolist(), float)) for s in (a, b))
        turn = _rotation(x.shape[1], fitted)
        linked = candidates(x @ turn, y @ turn, block, budget)
        if same:
            np.fill_diagonal(linked, False)
        left, right = np.nonzero(linked)
        for at in range(0, len(left), PAIRS):
            i, j = left[at : at + PAIRS], right[at : at + PAIRS]
            linked[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= least
        ids, others = a.vec_id.to_numpy(), b.vec_id.to_numpy()
        counts = [(ids, linked @ b.copies.to_numpy())] + ([] if same else [(others, a.copies.to_numpy() @ linked)])
        out = [pd.DataFrame({"a": i, "b": i, "n": n}) for i, n in counts]
        out.append(pd.DataFrame(spanning_links(linked, ids, others), columns=["a", "b"], dtype="int64").assign(n=0))
        out = pd.concat(out)
        return out[(out.n > 0) | (out.a != out.b)]
    return run


def embedding_components(vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors``.

    Vectors of one label (not null) and length are linked when their cosine, in double precision, is
    at least ``least_cosine``. Null, empty and zero vectors and those with null or non-finite parts link
    with nothing. ``component_id`` is the smallest id reachable by links, and ``kept`` marks it. Equal
    vectors are compared once and counted as often as they occur.
    """
    budget = 2 - 2 * least_cosine
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = F.expr("""label is not null and vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = rows.withColumn("copy", F.when(F.coalesce(usable, F.lit(False)), F.struct("label", F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g"))))
    distinct = materialize(rows.where("copy is not null").groupBy("copy").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    fitted = fit_rotations(distinct.orderBy("copy.h", "vec_id").limit(SAMPLE).select("copy.label", "embedding").toPandas())
    strips = materialize(distinct.select("vec_id", F.col("copy.label").alias("label"), "embedding").mapInPandas(
        _strips(budget, fitted), "vec_id long, label string, size int, block int, strip int"), "strips")
    place = ["label", "size", "block", "strip"]
    chunks = strips.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    nearby = chunks.withColumn("next", F.explode(F.array(F.col("strip"), F.col("strip") + 1))).join(
        chunks.select("label", "size", "block", F.col("strip").alias("next"), F.col("chunks").alias("others")), ["label", "size", "block", "next"])
    pairs = nearby.withColumn("i", F.explode(F.expr("sequence(0, chunks - 1)"))).withColumn("j", F.explode(F.expr("sequence(0, others - 1)"))).where(
        "strip != next or i <= j").withColumn("same", F.expr("strip = next and i = j"))
    tile = ["label", "size", "block", "strip", "i", "next", "j", "same"]
    sides = pairs.select(F.struct(*tile).alias("tile"), F.explode(F.expr(
        "if(same, array(struct(0 as side, strip as at, i as chunk)), array(struct(0 as side, strip as at, i as chunk), struct(1 as side, next as at, j as chunk)))")).alias("s")).select(
        "tile", "tile.label", "tile.size", "tile.block", "tile.same", "s.side", F.col("s.at").alias("strip"), "s.chunk")
    dealt = strips.join(chunks, place).withColumn("chunk", F.expr("cast(pmod(xxhash64(vec_id), chunks) as int)")).drop("chunks").join(
        sides, [*place, "chunk"]).join(distinct.select("vec_id", "copies", "embedding"), "vec_id")
    found = materialize(dealt.select("tile", "block", "same", "side", "vec_id", "copies", "embedding").groupBy("tile").applyInPandas(
        _links(least_cosine, budget, fitted), "a long, b long, n long"), "near")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("a != b"), "a", "b").toDF("vec_id", "root")
    named = distinct.select("copy", "vec_id", "copies").join(counts, "vec_id", "left").join(roots, "vec_id", "left").select(
        F.col("copy").alias("c"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root"))
    return rows.select("vec_id", "copy").join(named, F.col("copy") == F.col("c"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))

"""A bounded filter in front of joins that need few rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = 1 << 20


def likely_partners(rows: DataFrame, wanted: DataFrame, key: str, wanted_key: str | None = None) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted`` (under ``wanted_key`` or the same name), so that the join that follows shuffles less.

    Broadcasts the distinct hash codes of the wanted keys, of which there are at most ``CODES`` whatever
    the size of ``wanted``. Rows that share a code with a wanted key stay; the join itself decides.
    """
    def code(c: str):
        return F.pmod(F.xxhash64(c), F.lit(CODES)).alias("_code")

    return rows.withColumn("_code", code(key)).join(F.broadcast(wanted.select(code(wanted_key or key)).distinct()), "_code", "left_semi").drop("_code")

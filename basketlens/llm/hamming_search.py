"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

Codes are cut into segments, each with an index of its own.  A search looks up the segments of
the query with ever more flipped bits.  Once all segments have been tried with up to ``r`` flipped
bits, every code with fewer than ``segments * (r + 1)`` different bits has been met, so a query is
done as soon as its k-th verified distance is below that.

Codes of up to 64 bits are integers.  Longer ones are arrays of integers, over which their bits are
spread evenly.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Bits of an integer.
WORD_BITS = 64
NEIGHBOURS = 10
#: Ids that are divisible by this are searched for.
QUERY_STEP = 50


def _even(bits: int, parts: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``parts`` even parts."""
    edges = [bits * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _words(bits: int) -> list[tuple[int, int]]:
    """First bit and width of each integer of a code."""
    return _even(bits, -(-bits // WORD_BITS))


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str, bits: int = WORD_BITS) -> DataFrame:
    """Binary codes (``id``, ``code``) of vectors with at most ``bits`` coordinates.

    Bit i is set if coordinate i is positive.  A missing coordinate counts as zero; a longer vector
    is an error.  Rows without an id or a vector are left out, repeated ones count once.
    """
    def bit(at: int, place: int) -> F.Column:
        positive = F.coalesce(F.get(vector_column, F.lit(at)) > 0, F.lit(False))
        return F.shiftleft(positive.cast("long"), place)

    words = [
        reduce(lambda a, b: a.bitwiseOR(b), [bit(start + i, i) for i in range(width)]) for start, width in _words(bits)
    ]
    code = words[0] if len(words) == 1 else F.array(*words)
    too_long = F.raise_error(F.lit(f"a vector has more than {bits} coordinates"))
    return vectors.dropna(subset=[id_column, vector_column]).select(
        F.col(id_column).alias("id"), F.when(F.size(vector_column) > bits, too_long).otherwise(code).alias("code")
    ).distinct()


def _cut(bits: int, count: int) -> list[tuple[int, int, int]]:
    """Integer, first bit and width of each segment, for an index of ``count`` codes."""
    return [
        (word, *part)
        for word, (_, width) in enumerate(_words(bits))
        for part in _even(width, min(width, max(1, round(width / math.log2(max(count, 2))))))
    ]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, bits: int = WORD_BITS) -> DataFrame:
    """The ``k`` codes closest to each query by Hamming distance, smaller ids first among equals.

    Both tables have ``id`` and ``code``; a query's own row is no neighbour of it.  Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``distance``.  With fewer than ``k`` other codes,
    all are returned.
    """
    codes = stored(codes, "binary_codes")
    total = codes.count()
    segments = _cut(bits, total)
    # Of equal codes only the k + 1 smallest ids can be among the nearest, so a code that very many
    # rows share is indexed like any other.
    order = Window.partitionBy("code").orderBy("id")
    index = stored(
        codes.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "binary_code_index",
    )

    def word(code: str, at: int) -> F.Column:
        return F.col(code) if bits <= WORD_BITS else F.get(code, F.lit(at))

    def segment(code: str, at: int) -> F.Column:
        of, start, width = segments[at]
        return F.shiftright(word(code, of), start).bitwiseAND(F.lit((1 << width) - 1))

    def flipped(at: int, width: int, radius: int) -> F.Column:
        """The query's segment with every choice of ``radius`` of its bits flipped."""
        masks = ", ".join(f"{sum(1 << bit for bit in chosen)}L" for chosen in combinations(range(width), radius))
        return F.transform(F.expr(f"array({masks})"), lambda mask: segment("query_code", at).bitwiseXOR(mask))

    values = F.explode(F.array(*(
        F.struct(F.lit(i).alias("segment"), segment("code", i).alias("value")) for i in range(len(segments))
    )))
    posted = index.select("code", "ids", values.alias("post")).select("code", "ids", "post.*")
    asked = stored(queries.select(F.col("id").alias("query_id"), F.col("code").alias("query_code")), "code_queries")
    waiting, best, finished = asked, None, []
    for radius in range(max(width for *_, width in segments) + 1):
        flips = F.explode(F.array(*(
            F.struct(F.lit(i).alias("segment"), flipped(i, width, radius).alias("values"))
            for i, (*_, width) in enumerate(segments) if width >= radius
        )))
        probes = waiting.select("query_id", "query_code", flips.alias("flip")).select(
            "query_id", "query_code", "flip.segment", F.explode("flip.values").alias("value")
        )
        distance = reduce(add, [
            F.bit_count(word("code", i).bitwiseXOR(word("query_code", i))) for i in range(len(_words(bits)))
        ])
        # A code may be met in several segments and rounds: it counts at its closest segment only.
        closest = F.array_min(F.array(*(
            F.struct(
                F.bit_count(segment("code", i).bitwiseXOR(segment("query_code", i))).alias("bits"), F.lit(i).alias("segment")
            )
            for i in range(len(segments))
        )))
        met = (
            # Every query has many probes, so neither side is small enough to broadcast.
            probes.hint("merge").join(posted, ["segment", "value"])
            .filter((closest["bits"] == radius) & (closest["segment"] == F.col("segment")))
            .select("query_id", "query_code", "code", distance.alias("distance"), F.explode("ids").alias("id"))
            .filter((F.col("id") != F.col("query_id")) | (F.col("code") != F.col("query_code")))
            .drop("code")
        )
        ranked = Window.partitionBy("query_id", "query_code").orderBy("distance", "id")
        met = met if best is None else met.unionByName(best.drop("rank"))
        best = stored(met.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k), "nearest_codes")
        covered = len(segments) * (radius + 1) - 1
        done = best.filter((F.col("rank") == k) & (F.col("distance") <= covered)).select(
            "query_id", "query_code"
        )
        keys = ["query_id", "query_code"]
        finished.append(best.join(done, keys, "left_semi"))
        waiting = stored(waiting.join(done, keys, "left_anti"), "code_queries")
        best = best.join(done, keys, "left_anti")
        if waiting.isEmpty():
            break
    # What is left had fewer than k others to find, and has met them all.
    finished.append(best)
    return reduce(DataFrame.unionByName, finished).select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes to every fiftieth vector of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    bits = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    codes = sign_codes(vectors, "vec_id", "embedding", bits)
    return nearest_codes(codes, codes.filter(F.col("id") % QUERY_STEP == 0), bits=bits)

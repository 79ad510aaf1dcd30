"""Fixity of web archives: Merkle trees over their records, compared between replicas.

Each record is hashed.  The records that start in the same range of an archive's bytes make a
leaf, and neighbouring ranges are hashed together level by level up to a root.  Two replicas are
compared from the roots down, following only branches whose hashes differ.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Size that archives are filled to, about.
ARCHIVE_BYTES = 1 << 24
#: Bytes of an archive whose records make one leaf, and children of every node above, as powers of 2.
RANGE_BITS = 16
FAN_OUT_BITS = 4


def warc_records(pages: DataFrame, captured_at: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Lay web pages out as WARC response records.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``captured_at`` is the WARC date of all.
    Returns ``archive``, ``offset``, ``length`` and ``record`` (its bytes).  Nulls count as empty.
    Pages are dealt to archives by a hash, so that none grows far beyond ``archive_bytes``.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    ).cast("binary")
    records = pages.select(
        "page_id", F.concat(head, body, F.lit("\r\n\r\n").cast("binary")).alias("record")
    ).withColumn("length", F.length("record").cast("long"))
    total = pages.agg(F.sum(F.octet_length(F.coalesce("html", F.lit(""))) + 200)).first()[0] or 0
    archive = F.pmod(F.xxhash64("page_id", "record"), F.lit(total // archive_bytes + 1))
    written = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("archive", archive).select(
        "archive", F.coalesce(F.sum("length").over(written), F.lit(0)).alias("offset"), "length", "record"
    )


def hash_records(records: DataFrame) -> DataFrame:
    """Replace the bytes of archive records by their SHA-256: the leaves' content."""
    return records.select("archive", "offset", "length", F.sha2("record", 256).alias("hash"))


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """Hash the nodes of each range, in the order of their places."""
    children = F.sort_array(F.collect_list(F.struct("place", "hash")))
    return nodes.groupBy("archive", F.shiftright("place", bits).alias("place")).agg(
        F.sha2(F.to_json(children), 256).alias("hash")
    )


def merkle_levels(hashed: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (``archive``, ``place``, ``hash``) of every level, records first.

    ``hashed`` comes from :func:`hash_records`.  A record's place is its offset.
    """
    tree = [hashed.select("archive", F.col("offset").alias("place"), F.sha2(F.concat_ws(":", "length", "hash"), 256).alias("hash"))]
    for level in range(levels):
        tree.append(stored(_parents(tree[-1], FAN_OUT_BITS if level else RANGE_BITS), f"merkle_level_{level}"))
    return tree


def locate_damage(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Find the records in which two replicas of the same archives differ.

    Both tables have ``archive``, ``offset``, ``length`` and ``record``.  Returns one row per
    offset at which they differ: ``archive``, ``offset``, ``status`` (``damaged``, or ``missing``
    or ``extra`` in the replica), and the lengths and hashes on both sides.  Equal replicas give
    no rows.  A null record counts as missing.
    """
    sides = [stored(hash_records(side.dropna(subset=["record"])), "record_hashes") for side in (primary, replica)]
    size = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = 1 + max(0, math.ceil((size.bit_length() - RANGE_BITS) / FAN_OUT_BITS))
    ours, theirs = (merkle_levels(side, levels) for side in sides)
    suspects = None
    for level in range(levels, -1, -1):
        nodes = [ours[level], theirs[level]]
        if suspects is not None:
            bits = FAN_OUT_BITS if level else RANGE_BITS
            parents = suspects.select("archive", F.col("place").alias("parent"))
            nodes = [
                side.withColumn("parent", F.shiftright("place", bits)).join(parents, ["archive", "parent"], "left_semi")
                for side in nodes
            ]
        a, b = (side.select("archive", "place", "hash") for side in nodes)
        suspects = a.join(b.withColumnRenamed("hash", "other"), ["archive", "place"], "full").filter(
            ~F.col("hash").eqNullSafe(F.col("other"))
        )
        suspects = stored(suspects.select("archive", "place"), "merkle_suspects")
    found = suspects.withColumnRenamed("place", "offset")
    for side, name in zip(sides, ("primary", "replica")):
        found = found.join(
            side.select("archive", "offset", F.col("length").alias(f"{name}_length"), F.col("hash").alias(f"{name}_hash")),
            ["archive", "offset"], "left",
        )
    status = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("primary_hash").isNull(), "extra")
    return found.withColumn("status", status.otherwise("damaged")).select(
        "archive", "offset", "status", "primary_length", "replica_length", "primary_hash", "replica_hash"
    )

"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32

# Up to this many distinct keys (8-byte ids, some tens of MB as a hash table) are sent to every task.
BROADCAST_KEYS = 1_000_000


def salted_semi_join(big: DataFrame, keys: DataFrame, key: str, spread_by: str,
                     salts: int = DEFAULT_SALTS) -> DataFrame:
    """Rows of ``big`` whose ``key`` appears in ``keys``, without a hot key skewing a task.

    Each row of ``big`` gets a salt from a hash of ``spread_by`` (a column that varies
    within a key, such as a purchase id); each distinct key of ``keys`` is repeated once per
    salt.  The join then partitions on (key, salt), so a key holding a third of all rows is
    split across ``salts`` tasks.  ``keys`` grows by the factor ``salts`` only, and holds
    one row per distinct key.
    """
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
    fanned = keys.select(key).distinct().withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
    )
    return salted.join(fanned, [key, "_salt"], "left_semi").select(*big.columns)


def rows_of_keys(big: DataFrame, keys: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` is among the stored, distinct whole-number ``keys``.

    A few keys go to every task, so ``big`` is filtered where it is read; more keys take the salted join.
    """
    if keys.count() <= BROADCAST_KEYS:
        return big.join(F.broadcast(keys), key, "left_semi").select(*big.columns)
    return salted_semi_join(big, keys, key, spread_by)

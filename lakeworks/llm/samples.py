"""Held-out folds and bounded, repeatable samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a row's key as text leaves this remainder.

    A row without a key belongs to the fold: it is never learned from.
    """
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(True))


def per_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label value, picked by a hash of the key.

    The picked share of a class follows from its row count, so every run
    picks the same rows. Twice the expected number is the hard bound, which
    only keys repeated without end can reach.
    """
    sizes = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not sizes:
        return rows.limit(0)
    share = F.lit(None).cast("double")
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(most / size)).otherwise(share)
    ticket = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(ticket < share).limit(2 * most * len(sizes))

"""What a trip usually costs, learned as medians over ever finer groups of like trips.

The model is a table: the median charge of all trips, of those of about the
same distance, of these with the same rate, and of these that took about as
long. A trip is expected to cost what the finest group with enough trips did.
Distances and durations are capped, so the table has a fixed greatest size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lakeworks.functions.time import duration_minutes
from lakeworks.operators.relational import apply_in_batches

GROUPS = ["half_miles", "rate", "five_minutes"]
#: Trips that a group needs to count.
ENOUGH = 5


def with_groups(trips: DataFrame) -> DataFrame:
    """Trips with the groups they belong to; what is missing, unknown or out of range has groups of its own."""
    capped = lambda value, most: F.coalesce(F.floor(F.greatest(F.lit(-1), F.least(F.lit(most), F.nanvl(value, F.lit(-1.0))))), F.lit(-1)).cast("int")
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return trips.withColumns({"half_miles": capped(F.col("trip_distance") * 2, 120), "five_minutes": capped(minutes / 5, 36),
                              "rate": F.when(F.col("RatecodeID").between(1, 6), F.col("RatecodeID")).otherwise(-1)})


def usual_fares(trips: DataFrame) -> DataFrame:
    """The median charge and the number of trips of every group; a coarser group has null in the finer columns."""
    return with_groups(trips).rollup(*GROUPS).agg(F.percentile_approx("total_amount", 0.5).alias("usual"), F.count(F.lit(1)).alias("trips"))


def expect(model: pd.DataFrame, trips: pd.DataFrame) -> np.ndarray:
    """The expected charge of each trip; 0 if the model saw no trips."""
    found = np.full(len(trips), np.nan)
    for depth in range(len(GROUPS), -1, -1):
        own, finer = GROUPS[:depth], GROUPS[depth:]
        table = model[model[own].notna().all(axis=1) & model[finer].isna().all(axis=1)]
        if depth:
            table = table[table["trips"] >= ENOUGH].astype({c: "int64" for c in own})
            usual = trips[own].merge(table[[*own, "usual"]], on=own, how="left")["usual"].to_numpy()
        else:
            usual = table["usual"].iloc[0] if len(table) else 0.0
        found = np.where(np.isnan(found), usual, found)
    return found


def with_expected(trips: DataFrame, folder: str) -> DataFrame:
    """``trips`` with the charge that the model saved in ``folder`` expects."""
    rows = trips.sparkSession.read.parquet(folder).toPandas()  # some ten thousand rows at most
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in trips.schema.fields)
    return apply_in_batches(with_groups(trips), lambda: rows, lambda model, batch: batch.drop(columns=GROUPS).assign(expected_amount=expect(model, batch)),
                            f"{columns}, expected_amount double")


def fit_fares(trips: DataFrame, folder: str, share: float = 0.99) -> None:
    """Learn from ``trips`` and save the model: the usual charges, and the difference that ``share`` of the trips stay within."""
    usual_fares(trips).write.parquet(f"{folder}/usual")
    wanted = trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "RatecodeID", "total_amount")
    away = F.abs(F.col("total_amount") - F.col("expected_amount"))
    with_expected(wanted, f"{folder}/usual").agg(F.percentile_approx(away, share, 100_000).alias("most")).write.parquet(f"{folder}/limit")


def judge_fares(trips: DataFrame, folder: str) -> DataFrame:
    """``expected_amount``, ``difference`` and ``is_unusual`` of every trip, by the model saved in ``folder``."""
    limit = trips.sparkSession.read.parquet(f"{folder}/limit").first()[0]
    wanted = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount"]
    found = with_expected(trips.select(*wanted, "tpep_dropoff_datetime", "RatecodeID"), f"{folder}/usual")
    difference = F.col("total_amount") - F.col("expected_amount")
    return found.select(*wanted, "expected_amount", difference.alias("difference"),
                        (F.abs(difference) > F.lit(limit)).alias("is_unusual") if limit is not None else F.lit(False).alias("is_unusual"))

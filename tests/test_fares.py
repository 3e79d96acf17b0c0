"""Usual fares: the error on later trips, saved models, and models that are loaded once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeworks.operators import fares
from lakeworks.operators.relational import apply_in_batches
from lakeworks.plans import trips


def test_expected_fares_beat_the_median(spark, sf_small, scratch_dir):
    judged = trips.unusual_fares(spark, sf_small, model=f"{scratch_dir}/model")
    yellow = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    start = F.lit("2021-07-01 00:00:00").cast("timestamp_ntz")
    assert judged.count() == yellow.where(F.col("tpep_pickup_datetime") >= start).count()
    assert judged.where("expected_amount IS NULL OR is_unusual IS NULL").count() == 0
    median = yellow.where((F.col("tpep_pickup_datetime") < start) & (F.col("total_amount") > 0)).select(F.percentile("total_amount", 0.5)).first()[0]
    error, plain = judged.where("total_amount > 0").agg(F.avg(F.abs("difference")), F.avg(F.abs(F.col("total_amount") - median))).first()
    assert error <= 0.7 * plain

    saved = {f: os.path.getmtime(f"{scratch_dir}/model/usual/{f}") for f in os.listdir(f"{scratch_dir}/model/usual")}
    again = trips.unusual_fares(spark, sf_small, model=f"{scratch_dir}/model")
    assert sorted(map(str, again.collect())) == sorted(map(str, judged.collect()))
    assert saved == {f: os.path.getmtime(f"{scratch_dir}/model/usual/{f}") for f in os.listdir(f"{scratch_dir}/model/usual")}


def test_a_hundredth_of_the_learned_trips_is_unusual(spark, sf_small, scratch_dir):
    paid = spark.read.parquet(f"{sf_small}/yellow_trips.parquet").where("total_amount > 0")
    fares.fit_fares(paid, scratch_dir)
    judged = fares.judge_fares(paid, scratch_dir)
    assert 0 < judged.where("is_unusual").count() <= 0.01 * judged.count()


def test_no_trips_to_learn_from(spark, sf_small, scratch_dir):
    yellow = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    fares.fit_fares(yellow.limit(0), scratch_dir)
    assert {(r.expected_amount, r.is_unusual) for r in fares.judge_fares(yellow.limit(20), scratch_dir).collect()} == {(0.0, False)}


def test_a_model_is_loaded_once_in_each_process(spark, scratch_dir):
    def load():
        with open(f"{scratch_dir}/loads", "a") as log:
            log.write(f"{os.getpid()}\n")
        return 3

    rows = spark.range(20_000).repartition(40)
    tripled = apply_in_batches(rows, load, lambda model, batch: batch.assign(pid=os.getpid(), id=batch["id"] * model), "id long, pid long")
    found = tripled.groupBy("pid").agg(F.sum("id").alias("total")).collect()
    assert sum(r.total for r in found) == 3 * sum(range(20_000))
    with open(f"{scratch_dir}/loads") as log:
        loads = log.read().split()
    assert len(loads) == len(set(loads)) < 40 and {str(r.pid) for r in found} <= set(loads)

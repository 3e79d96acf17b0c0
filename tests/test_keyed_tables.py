"""Tables that change by parts, histories that only grow, and the replay of changes with its state."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from lakeworks.operators import keyed


def files_below(folder: str) -> dict[str, float]:
    return {os.path.join(at, n): os.path.getmtime(os.path.join(at, n)) for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_a_small_batch_leaves_other_parts_alone(spark, scratch_dir):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v"), F.lit(None).cast("string").alias("key_part_of"))
    schema = "k string, v int, key_part_of string"
    keyed.create_keyed(rows.union(spark.createDataFrame([(None, 7, "x")], schema)), "keyed_case", "k", scratch_dir, parts=40)
    before, files = keyed.part_folders(spark, "keyed_case"), files_below(f"{scratch_dir}/data")
    assert len(before) == 40

    batch = spark.createDataFrame([(str(i), 1, "new") for i in (3, 4, 5, 9000)], schema)
    gone = spark.createDataFrame([("10",), ("11",), ("12345",)], "k string")
    for _ in range(2):
        keyed.upsert_keyed("keyed_case", batch, gone)
        want = {str(i): 0 for i in range(2000)} | {k: 1 for k in ("3", "4", "5", "9000")} | {None: 7}
        del want["10"], want["11"]
        assert {r.k: r.v for r in spark.table("keyed_case").collect()} == want
    touched = set(keyed.parts_of("keyed_case", batch.select("k").union(gone)))
    after = keyed.part_folders(spark, "keyed_case")
    assert len(touched) <= 7 and {n: f for n, f in after.items() if n not in touched} == {n: f for n, f in before.items() if n not in touched}
    assert all(after[n] != before[n] for n in touched if n in after)
    assert files.items() <= files_below(f"{scratch_dir}/data").items()


def test_updates_deletes_and_empty_tables(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0)], "k int, v double")
    keyed.create_keyed(rows.limit(0), "keyed_empty_case", "k", f"{scratch_dir}/a", parts=4)
    assert spark.table("keyed_empty_case").count() == 0 and spark.table("keyed_empty_case").columns == ["k", "v"]
    keyed.upsert_keyed("keyed_empty_case", rows)
    keyed.update_keyed(spark, "keyed_empty_case", F.col("v") > 6, {"v": F.col("v") + 1})
    same = keyed.part_folders(spark, "keyed_empty_case")
    keyed.update_keyed(spark, "keyed_empty_case", F.col("v") > 100, {"v": F.lit(0.0)})
    assert keyed.part_folders(spark, "keyed_empty_case") == same
    assert rows_of(spark.table("keyed_empty_case")) == [(1, 5.0), (2, None), (3, 8.0)]
    keyed.delete_keyed("keyed_empty_case", rows.select("k"))
    assert spark.table("keyed_empty_case").count() == 0


def change(lsn: int, key: str, op: str, amount: str | None) -> tuple:
    """A made-up change event of the payments table."""
    after = None if op == "d" else {"transaction_id": key, "amount": amount}
    value = {"before": {"transaction_id": key}, "after": after, "op": op, "ts_ms": 1_600_000_000_000 + lsn, "source": {"lsn": lsn}}
    return ("cdc_transactions", 0, lsn, None, bytearray(json.dumps(value).encode()), None)

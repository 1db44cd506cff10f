"""The guards that keep plans safe at scale behave the same on both of their paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabforge.session import join_lookup


def test_join_lookup_same_rows_broadcast_or_shuffled(spark):
    rows = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)], "i int, k string"
    )
    lookup = rows.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    small = {tuple(r) for r in join_lookup(rows, lookup, ["k"], "left").collect()}
    large = {tuple(r) for r in join_lookup(rows, lookup, ["k"], "left", max_broadcast_rows=0).collect()}
    assert small == large and len(small) == 301
    plan_small = join_lookup(rows, lookup, ["k"], "left")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan_small


def test_label_conflicts_found_across_number_spellings(spark, tmp_path):
    from tabforge.plans.connections import connection_label_conflicts, connection_repeat_records

    ones = ",".join(["1"] * 40)
    lines = [
        f"{ones},0,normal",
        f"{ones},-0,flood",
        f"{ones.replace('1', '1.00', 1)},0,sweep",
        f"{ones},5,normal",
        f"{ones},5,normal",
        f"{ones},7,probe",
    ]
    table = tmp_path / "connection_lines.parquet"
    spark.createDataFrame(
        [(i, "capture.csv", line) for i, line in enumerate(lines)], "line_no long, source_file string, line string"
    ).coalesce(1).write.parquet(str(table))
    conflicts = connection_label_conflicts(spark, str(tmp_path)).collect()
    assert len(conflicts) == 1 and (conflicts[0].n_normal, conflicts[0].n_other) == (1, 2)
    repeats = connection_repeat_records(spark, str(tmp_path)).collect()
    assert [(r.copies, r.first_line_no) for r in repeats] == [(2, 3)]

"""Fitted jobs follow their table within one session."""

import glob
import os

from pyspark.sql import functions as F

from tabforge.plans.jobs import accident_forest_job, connection_logistic_job, connection_tree_job
from tabforge.sources.accidents import read_accidents
from tabforge.sources.connection_lines import read_connection_lines


def test_a_changed_table_is_fitted_anew(spark, sf0001, tmp_path):
    jobs = {"connection_lines": [connection_tree_job, connection_logistic_job], "accidents": [accident_forest_job]}
    tables = {"connection_lines": read_connection_lines(spark, sf0001), "accidents": read_accidents(spark, sf0001)}
    value = lambda job, folder: sorted(map(str, job(spark, str(folder)).collect()))
    grown, fresh = tmp_path / "grown", tmp_path / "fresh"
    for name, table in tables.items():
        key = F.pmod(F.xxhash64(*table.columns), F.lit(4)) == 0
        table.where(~key).coalesce(1).write.parquet(str(grown / f"{name}.parquet"))
        before = [value(job, grown) for job in jobs[name]]
        assert before == [value(job, grown) for job in jobs[name]]
        table.where(key).coalesce(1).write.mode("append").parquet(str(grown / f"{name}.parquet"))
        # The same files under a path that no earlier result is kept for.
        os.makedirs(fresh / f"{name}.parquet")
        for path in glob.glob(str(grown / f"{name}.parquet" / "*.parquet")):
            os.link(path, fresh / f"{name}.parquet" / os.path.basename(path))
        after = [value(job, grown) for job in jobs[name]]
        assert after == [value(job, fresh) for job in jobs[name]]
        assert all(a != b for a, b in zip(after, before, strict=True))

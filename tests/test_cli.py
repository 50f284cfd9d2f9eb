"""The command line runs a query function and a job."""

from __future__ import annotations

from playmart.__main__ import main


def test_run_query_and_lake(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/top"
    assert main(["run", "playmart.plans.reports:top_songs_per_week", "--input", sf_small,
                 "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["lake", "--local", "--input", sf_small, "--output", f"{scratch_dir}/lake"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/lake/songplays").count() > 0

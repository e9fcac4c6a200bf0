"""The command-line entry point finds every job and writes a result."""

from ovenbird.__main__ import available_jobs, main


def test_lists_jobs_of_every_family():
    jobs = available_jobs()
    for name in ["customer_spend", "runner_scorecard", "delivery_staging", "load_ratings", "streaming_hourly_volume"]:
        assert name in jobs
    assert "lines" in jobs  # stages can be run on their own too


def test_writes_a_result(spark, sf_dir, tmp_path):
    out = str(tmp_path / "spend")
    main(["customer_spend", sf_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0

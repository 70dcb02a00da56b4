"""The command-line runner and the cluster settings helper."""

from clinicflow.__main__ import job_names, main
from clinicflow.cluster import recommended_settings


def test_cli_lists_and_runs_jobs(spark, sf0001, capsys):
    names = job_names()
    assert {"full_refresh", "entity_kpis", "readmissions_30d"} <= set(names)
    assert main(["category_kpis", sf0001, "--show", "3"]) == 0
    assert "total_revenue" in capsys.readouterr().out


def test_partitions_scale_with_input():
    small = recommended_settings(10 * 1024**3)
    large = recommended_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)

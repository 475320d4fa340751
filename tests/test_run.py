"""Writing job results as replace-on-rerun tables."""

from larder.run import run_job


def test_parameters_pass_through(spark, sf001, tmp_path):
    got = run_job(spark, "far_customers", sf001, str(tmp_path / "far"), max_miles=10_000.0)
    assert got.count() == got.where("distance_in_miles is null").count()


def test_scale_settings_keep_partitions_of_one_size():
    from larder.session import scale_settings

    small = scale_settings(10 << 20)
    huge = scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(huge["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    mid = scale_settings(1 << 40)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096

"""The shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from strider.session import job_dir, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir().rstrip("/").endswith(folder.rstrip("/").split(":")[-1])
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(folder)

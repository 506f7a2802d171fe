"""The shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from estatekit.session import ensure_checkpoint_dir, shared_dir


def test_shared_dir_prefers_configured_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = shared_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    else:
        assert spark.sparkContext.getCheckpointDir() is not None
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()

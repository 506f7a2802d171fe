"""The report's weeks do not depend on the host's time zone."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

SCRIPT = """
import datetime as dt, tempfile
from estatekit.operators.reporting import activity_in_weeks
from estatekit.session import build_session
spark = build_session("zone", master="local[1]", extra_conf={"spark.sql.warehouse.dir": tempfile.mkdtemp()})
rows = spark.sql("SELECT id, CAST(t AS timestamp_ntz) AS activity_ts FROM VALUES (1, '2024-03-03 23:59:59'), "
                 "(2, '2024-03-04 00:00:00'), (3, '2024-03-10 23:59:59'), (4, '2024-03-11 00:00:00') AS v(id, t)")
print("IDS", sorted(r.id for r in activity_in_weeks(rows, [dt.date(2024, 3, 4)]).collect()))
"""


@pytest.mark.parametrize("zone", ["Asia/Hong_Kong", "America/New_York"])
def test_weeks_in_other_zones(zone):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=120,
                          env=os.environ | {"TZ": zone, "PYTHONPATH": root})
    assert "IDS [2, 3]" in done.stdout, done.stderr[-800:]

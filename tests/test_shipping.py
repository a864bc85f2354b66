"""Executors need not have the package installed: its code ships with the parse step."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from safra.session import build_session
from safra.plans import open_interest
spark = build_session("local[2]", conf={{"spark.sql.shuffle.partitions": "2"}})
print("rows", open_interest.query_open_interest(spark, {root!r}).count())
spark.stop()
"""


def test_parse_runs_where_the_package_is_not_importable(data_dir):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    workdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    code = SCRIPT.format(repo=str(REPO), root=f"{data_dir}/sf0.001")
    done = subprocess.run([sys.executable, "-c", code], cwd=workdir, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows " in done.stdout and int(done.stdout.split("rows ")[1].split()[0]) > 0

"""Jobs on a plain Spark installation, which has no checkpoint folder set."""

import os
import subprocess
import sys

JOB = """
from flowsight.session import build_session, checkpoint_root, cut_lineage
spark = build_session("local[1]", 1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert cut_lineage(spark.range(5)).count() == 5 and checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_session_without_checkpoint_folder(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run([sys.executable, "-c", JOB], env=env, cwd=os.getcwd(), capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]

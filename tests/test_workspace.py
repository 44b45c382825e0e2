import subprocess
import sys

#: Run in a process of its own: the shared test session has the setting.
SCRIPT = """
from pyspark.sql import SparkSession
from tripkit.sources import workspace

spark = (
    SparkSession.builder.master("local[1]")
    .config("spark.ui.enabled", "false")
    .getOrCreate()
)
first = workspace.new_work_dir(spark, "a")
second = workspace.new_work_dir(spark, "a")
assert first != second and first.rsplit("/", 2)[0] == second.rsplit("/", 2)[0]
assert workspace.saved(spark.range(3), "rows").count() == 3
spark.stop()
"""


def test_local_session_without_checkpoint_setting_gets_a_private_folder():
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]

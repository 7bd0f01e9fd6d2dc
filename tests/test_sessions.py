"""Jobs that write run again in a new session, whose catalog doesn't know what the first one left in the warehouse."""

import os
import subprocess
import sys

JOBS = """
import sys
from pyspark.sql import SparkSession
from snapkeep.plans import load_jobs
from snapkeep.streaming import jobs as streams

scratch, folder = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
    .config("spark.sql.warehouse.dir", scratch + "/warehouse").config("spark.checkpoint.dir", scratch + "/checkpoints").getOrCreate()
)
jobs = [load_jobs.keyed_upsert, load_jobs.snapshot_merge, load_jobs.run_load_specs, load_jobs.resume_load_specs]
print("ROWS", *(job(spark, folder).count() for job in [*jobs, streams.stream_order_updates, streams.stream_member_docs]))
"""


def test_second_session_on_the_same_warehouse(data_root, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    command = [sys.executable, "-c", JOBS, str(tmp_path), os.path.join(data_root, "sf0.001")]
    runs = [subprocess.run(command, cwd=root, capture_output=True, text=True, timeout=600) for _ in range(2)]
    counts = [[line for line in run.stdout.splitlines() if line.startswith("ROWS")] for run in runs]
    assert counts[0] and counts[0] == counts[1], runs[1].stderr[-2000:]

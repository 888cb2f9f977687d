import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_runs_a_job(data_root):
    folder = os.path.join(data_root, "sf0.001")
    run = subprocess.run([sys.executable, "-m", "loomix", "text_jobs.top_words", folder, "--show", "3",
                          "--master", "local[2]"], cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "rank" in run.stdout and "word" in run.stdout

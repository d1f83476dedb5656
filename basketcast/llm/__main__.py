"""Run a corpus job from the command line: ``python -m basketcast.llm JOB DATA_DIR [options]``."""

from basketcast.cli import discover_jobs, run_command
from basketcast.llm import jobs

if __name__ == "__main__":
    run_command(
        "basketcast.llm",
        "Preparing a text corpus for training, on Spark.",
        discover_jobs([jobs]),
    )

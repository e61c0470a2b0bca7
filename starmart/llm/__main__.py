"""Run a corpus job from the command line: ``python -m starmart.llm <job> <data_dir>``."""

from starmart.catalog import discover_jobs
from starmart.cli import main
from starmart.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))

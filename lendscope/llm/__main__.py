"""Run a corpus job from the command line: ``python -m lendscope.llm <job> <data_dir>``."""

from lendscope.__main__ import main
from lendscope.catalog import discover_jobs
from lendscope.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))

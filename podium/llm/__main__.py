"""Run a corpus job from the command line: ``python -m podium.llm JOB DATA_DIR [options]``."""

import sys

from podium.catalog import get_module_jobs
from podium.cli import main
from podium.llm import jobs

if __name__ == "__main__":
    sys.exit(main(offered=get_module_jobs(jobs)))

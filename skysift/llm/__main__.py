"""Entry point for running text jobs with ``python -m skysift.llm``."""

import sys

from skysift.cli import main
from skysift.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))

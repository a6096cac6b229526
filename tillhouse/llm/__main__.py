"""Run a corpus job: ``python -m tillhouse.llm JOB SOURCE [options]``."""

from tillhouse.cli import main
from tillhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

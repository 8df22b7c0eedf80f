"""CLI for the corpus jobs: `python -m roster_analytics.llm JOB DATA_DIR [--output DIR]`."""

from roster_analytics.cli import main
from roster_analytics.llm.queries import JOBS

if __name__ == "__main__":
    main(areas={"corpus": list(JOBS.values())})

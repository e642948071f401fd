"""CLI entry point for ``python -m rostrum.llm``: list the training-data jobs or run one on a directory of tables."""

from rostrum.cli import main
from rostrum.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS}, program="rostrum.llm")

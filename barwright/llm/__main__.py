"""Command-line entry point for the corpus jobs: ``python -m barwright.llm JOB --data FOLDER [options]``."""

from barwright.cli import build_parser, main
from barwright.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(
        main(parser=build_parser(JOBS, "Preparing text corpora on Spark."))
    )

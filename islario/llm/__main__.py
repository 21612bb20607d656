"""Command-line entry point for the corpus jobs: ``python -m islario.llm <job> <data folder> [options]``."""

from islario.cli import main
from islario.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

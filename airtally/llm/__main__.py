"""CLI entry point for the corpus jobs: `python -m airtally.llm <job> --data-dir <folder> [options]`."""

from airtally.cli import main
from airtally.llm import queries

if __name__ == "__main__":
    main(modules=[queries])

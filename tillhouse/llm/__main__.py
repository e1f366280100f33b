"""Command-line entry point for the corpus jobs: ``python -m tillhouse.llm JOB ...``."""

from tillhouse.cli import main

if __name__ == "__main__":
    main(packages=["tillhouse.llm"])

"""Entry point for the corpus jobs: ``python -m wardlight.llm <job> --data-dir <folder>``."""

from wardlight.cli import main
from wardlight.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

"""Command-line entry point for the text processing jobs: ``python -m tillroll.llm``."""

import sys

from tillroll.cli import main
from tillroll.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs], options=jobs.OPTIONS))

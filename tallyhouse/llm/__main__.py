"""Command-line interface for the corpus entry points: ``python -m tallyhouse.llm COMMAND DATA``."""

import sys

from tallyhouse.cli import main
from tallyhouse.llm import queries
from tallyhouse.llm.settings import SESSION_SETTINGS

if __name__ == "__main__":
    sys.exit(main(modules=[queries], settings=SESSION_SETTINGS))

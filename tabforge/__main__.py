"""Run the command-line jobs: ``python -m tabforge <command> ...``."""

from tabforge.cli import main

main()

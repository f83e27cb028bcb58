"""Command-line entry point: `python -m reelrank --help`."""

from reelrank.cli import main

main()

"""Command-line entry point: ``python -m blotter <module.job> <input_dir> [--out PATH]``."""

import sys

from blotter.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m tableprep``."""

from tableprep.cli import main

if __name__ == "__main__":
    main()

"""Command-line entry point."""

from lakemill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

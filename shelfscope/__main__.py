"""Command-line entry point."""

from shelfscope.cli import main

if __name__ == "__main__":
    main()

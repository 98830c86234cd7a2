"""CLI entry point for `python -m proportia`."""

from proportia.cli import main

if __name__ == "__main__":
    main()

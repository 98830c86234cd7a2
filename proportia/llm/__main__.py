"""CLI entry point for running corpus jobs with `python -m proportia.llm`."""

from proportia import llm
from proportia.cli import main

if __name__ == "__main__":
    main(packages=[llm], default_job="corpus_languages")

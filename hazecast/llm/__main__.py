"""Entry point for running the corpus commands with `python -m hazecast.llm` or `spark-submit`."""

from hazecast.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m slideloom` and spark-submit."""

from slideloom.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point. Run ``python -m vitalframe`` or pass this file to ``spark-submit``."""

from vitalframe.cli import main

if __name__ == "__main__":
    main()

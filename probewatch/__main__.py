"""Entry point for ``python -m probewatch`` and ``spark-submit``."""

from probewatch.cli import main

if __name__ == "__main__":
    main()

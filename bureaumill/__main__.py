"""CLI entry point for ``python -m bureaumill`` and ``spark-submit``."""

from bureaumill.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m feltmill`` and ``spark-submit``."""

from feltmill.cli import main

if __name__ == "__main__":
    main()

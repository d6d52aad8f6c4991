"""Entry point for ``python -m tunegrove`` and ``spark-submit``."""

from tunegrove.cli import main

if __name__ == "__main__":
    main()

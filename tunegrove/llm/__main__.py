"""Entry point for ``python -m tunegrove.llm JOB FOLDER [options]``."""

from tunegrove.cli import main
from tunegrove.llm import queries

if __name__ == "__main__":
    main(modules=[queries.__name__])

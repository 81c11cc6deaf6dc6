"""The entry point for ``python -m linepulse`` and for ``spark-submit``."""

from linepulse.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m motecast`` and for spark-submit."""

from motecast.cli import main

if __name__ == "__main__":
    main()

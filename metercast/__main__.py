"""Entry point for ``python -m metercast`` and ``spark-submit``."""

from metercast.cli import main

if __name__ == "__main__":
    main()

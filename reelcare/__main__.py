"""Entry point for ``python -m reelcare`` and ``spark-submit``."""

from reelcare.cli import main

if __name__ == "__main__":
    main()

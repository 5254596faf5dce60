"""Entry point for ``python -m reelfit`` and ``spark-submit``."""

from reelfit.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m reelmarket`` and spark-submit."""

from reelmarket.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m starassay`` and for ``spark-submit``."""

from starassay.cli import main

if __name__ == "__main__":
    main()

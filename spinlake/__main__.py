"""Entry point for ``python -m spinlake`` and for ``spark-submit``."""

from spinlake.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m signalyard`` and ``spark-submit``."""

from signalyard.cli import main

if __name__ == "__main__":
    main()

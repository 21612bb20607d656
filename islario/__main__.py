"""Entry point for ``python -m islario`` and for ``spark-submit``."""

from islario.cli import main

if __name__ == "__main__":
    main()

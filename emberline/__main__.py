"""Entry point for ``python -m emberline`` and for ``spark-submit``."""

from emberline.cli import main

if __name__ == "__main__":
    main()

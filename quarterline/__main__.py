"""CLI entry point for `python -m quarterline` and spark-submit."""

from quarterline.cli import main

if __name__ == "__main__":
    main()

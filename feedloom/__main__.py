"""Entry point for ``python -m feedloom``."""

from feedloom.cli import main

if __name__ == "__main__":
    main()

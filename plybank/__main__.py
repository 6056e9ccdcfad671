"""Entry point for `python -m plybank` and for `spark-submit`."""

from plybank.cli import main

if __name__ == "__main__":
    main()

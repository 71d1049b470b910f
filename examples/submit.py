"""Entry point for spark-submit. Takes the same arguments as `python -m wreckon`."""

from wreckon.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m wreckon`."""

from wreckon.cli import main

if __name__ == "__main__":
    main()

"""Command-line entry point. Run ``python -m tillhouse <job> --help`` for usage."""

from tillhouse.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m tableferry.jobs`."""

from tableferry.jobs.cli import main

if __name__ == "__main__":
    main()

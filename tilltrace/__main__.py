"""Entry point for `python -m tilltrace` and `spark-submit`."""

from tilltrace.cli import main

if __name__ == "__main__":
    main()

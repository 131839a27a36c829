"""Entry point for `python -m tilltrace.llm`."""

from tilltrace.llm.cli import main

if __name__ == "__main__":
    main()

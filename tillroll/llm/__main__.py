"""CLI entry point for `python -m tillroll.llm`."""

from tillroll.llm.cli import main

if __name__ == "__main__":
    main()

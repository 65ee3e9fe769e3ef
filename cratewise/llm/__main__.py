"""Entry point for `python -m cratewise.llm`. This file can also be passed directly to spark-submit."""

from cratewise.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m forkline.llm COMMAND DATA_DIR OUTPUT`."""

from forkline.llm.commands import main

if __name__ == "__main__":
    main()

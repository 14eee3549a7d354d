"""Entry point for `python -m forkline` and for spark-submit."""

from forkline.cli.main import main

if __name__ == "__main__":
    main()

"""Run a job with ``python -m footing``, or pass this file to ``spark-submit``."""

from footing.cli.commands import main

if __name__ == "__main__":
    main()

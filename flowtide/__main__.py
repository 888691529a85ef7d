"""Entry point for ``python -m flowtide`` and ``spark-submit``."""

from flowtide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

"""Entry point for ``python -m ledgerhound`` and for ``spark-submit``."""

from ledgerhound.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

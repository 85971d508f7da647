"""CLI entry point for `python -m tierhouse` and `spark-submit`."""

from tierhouse.cli import main

raise SystemExit(main())

"""CLI entry point: run ``python -m macrotide``, or pass this file to ``spark-submit``."""

from macrotide.cli import main

raise SystemExit(main())

"""Entry point: run with ``python -m lectern`` or pass this file to ``spark-submit``."""

from lectern.cli import main

main()

"""Entry point for ``python -m lootline`` and for ``spark-submit``."""

from lootline.cli import main

main()

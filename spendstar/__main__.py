"""Entry point for ``python -m spendstar`` and ``spark-submit``."""

import sys

from spendstar.cli import main

sys.exit(main())

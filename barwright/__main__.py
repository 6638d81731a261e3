"""Entry point for ``python -m barwright`` and ``spark-submit``."""

import sys

from barwright.cli import main

sys.exit(main())

"""Entry point for ``python -m pacegate`` and for ``spark-submit``."""

import sys

from pacegate.cli import main

sys.exit(main())

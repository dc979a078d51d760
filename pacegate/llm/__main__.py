"""Entry point for ``python -m pacegate.llm``: one subcommand per corpus report."""

import sys

from pacegate.cli import main
from pacegate.plans.catalog import get_area_jobs

sys.exit(main(catalog=get_area_jobs("llm")))

"""CLI entry point. Run ``python -m civicmill`` or pass this file to ``spark-submit``."""

import sys

from civicmill.cli import main

sys.exit(main())

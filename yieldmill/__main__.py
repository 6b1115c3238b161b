"""Entry point for ``python -m yieldmill`` and for spark-submit."""

import sys

from yieldmill.cli import main

sys.exit(main())

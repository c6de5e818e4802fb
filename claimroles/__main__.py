"""Entry point for ``python -m claimroles`` and ``spark-submit``."""

import sys

from claimroles.cli import main

sys.exit(main())

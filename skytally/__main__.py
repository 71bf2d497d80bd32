"""Entry point for ``python -m skytally`` and for ``spark-submit``."""

import sys

from skytally.cli import main

sys.exit(main())

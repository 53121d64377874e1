"""CLI entry point for ``python -m idlewatt`` and ``spark-submit``."""

import sys

from idlewatt.cli import main

sys.exit(main())

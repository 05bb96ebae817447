"""CLI entry point. Run ``python -m shelfmill`` or pass this file to spark-submit."""

import sys

from shelfmill.cli import main

sys.exit(main())

"""Entry point for ``python -m farelake``."""

import sys

from farelake.cli import main

sys.exit(main())

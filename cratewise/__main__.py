"""Entry point for `python -m cratewise` and spark-submit."""

import sys

from cratewise.cli import main

sys.exit(main())

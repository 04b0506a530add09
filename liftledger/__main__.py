"""Entry point for ``python -m liftledger``."""

import sys

from liftledger.cli import main

sys.exit(main())

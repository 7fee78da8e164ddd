import sys

from dwell.cli import main

sys.exit(main())

import sys

from dishlake.cli import main

sys.exit(main())

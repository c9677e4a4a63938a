import sys

from firmlake.cli import main

sys.exit(main())

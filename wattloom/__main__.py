import sys

from wattloom.cli import main

sys.exit(main())

import sys

from statefold.cli import main

sys.exit(main())

import sys

from voltledger.cli import main

sys.exit(main())

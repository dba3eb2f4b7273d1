import sys

from dialtally.cli import main

sys.exit(main())

import sys

from railhouse.cli import main

sys.exit(main())

import sys

from tailwatch.cli import main

sys.exit(main())

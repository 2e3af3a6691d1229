import sys

from tripdock.cli import main

sys.exit(main())

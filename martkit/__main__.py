import sys

from martkit.cli import main

sys.exit(main())

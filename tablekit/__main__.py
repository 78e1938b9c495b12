import sys

from tablekit.jobs import main

sys.exit(main())

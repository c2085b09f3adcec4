"""`python -m rollcall <job> --input <folder> --output <new folder>`."""

import sys

from rollcall.jobs import main

sys.exit(main())

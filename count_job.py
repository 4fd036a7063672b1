"""Command line of the file-to-file counting job: ``spark-submit count_job.py --help``."""

import sys

from lexispark.plans.jobs import main

if __name__ == "__main__":
    sys.exit(main())

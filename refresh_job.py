"""Command line of the folder refresh job: ``spark-submit refresh_job.py --help``."""

import sys

from lexispark.plans.refresh import main

if __name__ == "__main__":
    sys.exit(main())

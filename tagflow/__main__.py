"""``python -m tagflow <job> ...`` runs the command-line jobs."""

import sys

from tagflow.plans.cli import main

if __name__ == "__main__":
    sys.exit(main())

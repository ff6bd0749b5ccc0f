import sys

from caseflow.cli import main

sys.exit(main())

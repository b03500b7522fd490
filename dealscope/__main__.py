import sys

from dealscope.cli import main

sys.exit(main())

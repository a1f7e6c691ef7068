"""``python -m txwatch``: see ``txwatch.cli``."""

from txwatch.cli import main

raise SystemExit(main())

"""``python -m snapsync <job> --data DIR --work DIR``: see ``snapsync.cli``."""

from snapsync.cli import main

main()

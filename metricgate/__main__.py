"""Command line: ``python -m metricgate refresh --tables DIR --publish DIR``."""

from __future__ import annotations

import sys

from metricgate.plans.refresh import main


def run() -> int:
    argv = sys.argv[1:]
    if not argv or argv[0] != "refresh":
        print("usage: python -m metricgate refresh --tables DIR --publish DIR [--tolerance X]",
              file=sys.stderr)
        return 64
    return main(argv[1:])


if __name__ == "__main__":
    sys.exit(run())

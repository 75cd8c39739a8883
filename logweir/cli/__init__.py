"""Command-line interface: `python -m logweir COMMAND`."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from logweir.cli.parser import build_parser
from logweir.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (defaults to the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    args.job(build_session(args.master), args)

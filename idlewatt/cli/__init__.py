"""Command-line interface. Each command runs one job and prints a JSON summary."""

import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from idlewatt.cli.parser import build_parser
from idlewatt.errors import IdlewattError
from idlewatt.session import build_session


def _configure_logging(log_file: str | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        Path(log_file).parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("idlewatt").setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = build_parser().parse_args(argv)
    _configure_logging(options.log_file)
    try:
        result = options.job(build_session(), options)
    except IdlewattError as error:
        print(f"idlewatt: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result, indent=2, ensure_ascii=False))
    return 0

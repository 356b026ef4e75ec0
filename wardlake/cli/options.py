"""Command-line options shared by multiple subcommands."""

from argparse import ArgumentParser, ArgumentTypeError
from datetime import date
from pathlib import Path

from wardlake.functions.privacy import require_strong_salt
from wardlake.operators.objects import RETENTION_DAYS
from wardlake.plans.erasure import DEFAULT_ENVIRONMENT
from wardlake.sources.layout import Stores


class Option:
    """A command-line option. It is required unless it specifies a ``default`` or an ``action``."""

    def __init__(self, flag: str, description: str, **settings: object):
        self.flag = flag
        self.settings = {
            "help": description,
            "required": not {"default", "action"} & set(settings),
            **settings,
        }

    def add_to(self, parser: ArgumentParser, **overrides: object) -> None:
        parser.add_argument(self.flag, **self.settings | overrides)


def _read_salt_file(path: str) -> str:
    """Read and validate a salt file. A salt passed as an argument would leak into process lists and Spark logs."""
    try:
        salt = Path(path).read_text(encoding="utf-8").rstrip("\r\n")
        require_strong_salt(salt)
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from None
    return salt


def _location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in Stores.names() or not path:
        raise ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(Stores.names())}"
        )
    return name, path


LOCAL = Option(
    "--local",
    "run on this machine instead of a cluster",
    type=int,
    metavar="CORES",
    default=None,
)
OUTPUT = Option("--output", "new folder for the whole result as Parquet", default=None)
ROOT = Option("--root", "folder that holds the stores")
STORE = Option(
    "--store",
    "a store kept elsewhere",
    type=_location,
    metavar="NAME=PATH",
    action="append",
    default=[],
)
SNAPSHOT = Option("--snapshot", "folder with one exported table per NAME.parquet")
BUCKETS = Option("--buckets", "the number of parts per day", type=int)
INTO = Option("--into", "folder of the table to write")

SALT = Option(
    "--salt-file",
    "file that holds the salt",
    dest="salt",
    metavar="FILE",
    type=_read_salt_file,
)
NEW_SALT = Option(
    "--new-salt-file",
    "file with the new salt",
    dest="new_salt",
    metavar="FILE",
    type=_read_salt_file,
)

LINES = Option("--lines", "folder of delivered lines")
EVENTS = Option("--events", "folder of delivered events")
CHANGES = Option("--changes", "folder of the request table's change records")
POINTS = Option("--points", "folder of metric points")
FORMAT = Option(
    "--format",
    "file format of the feeds",
    choices=("parquet", "json"),
    default="parquet",
)

CHECKPOINT = Option(
    "--checkpoint", "shared folder in which the stream keeps its progress"
)
STREAMING = (
    FORMAT,
    CHECKPOINT,
    Option("--once", "handle what has arrived, then stop", action="store_true"),
)

ENVIRONMENT = Option(
    "--environment", "label of the metric points", default=DEFAULT_ENVIRONMENT
)
LAKE_TABLE = Option(
    "--lake-table", "catalog name of the lake", default="curated_health_records"
)
DATE = Option(
    "--date",
    "YYYY-MM-DD, by default today in UTC",
    type=date.fromisoformat,
    default=None,
)
KEEP_DAYS = Option(
    "--keep-days", "how many days before --date stay", type=int, default=RETENTION_DAYS
)

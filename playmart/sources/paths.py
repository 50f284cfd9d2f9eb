"""Which stored files a load reads.

Editor autosave copies (``.ipynb_checkpoints/`` folders, ``-checkpoint``
names) and side files (``.tmp``, ``.crc``, manifests) sit beside the data
and must never be loaded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.util import as_col

# Glob-like layouts of the lake job: exactly three levels below log_data and
# four below song_data.
LOG_LAYOUT = r"^log_data/[^/]+/[^/]+/[^/]+\.json$"
SONG_LAYOUT = r"^song_data/[^/]+/[^/]+/[^/]+/[^/]+\.json$"


def is_loadable_json(path) -> Column:
    """A .json file at any depth that is not an autosave copy."""
    p = as_col(path)
    return (p.endswith(".json") & ~p.contains("-checkpoint")
            & ~p.contains("/.ipynb_checkpoints/"))


def matches_layout(path, layout: str) -> Column:
    return as_col(path).rlike(layout)


def is_record_line(line) -> Column:
    """A line that holds anything but white space."""
    return as_col(line).rlike(r"\S")


def record_lines(content) -> Column:
    """The lines of a file's content that hold a record, in file order."""
    return F.filter(F.split(as_col(content), r"\r?\n"), lambda x: x.rlike(r"\S"))


def render_template(template: str, params: dict) -> str:
    """Fill a path template such as 'log_data/{year}/{month}/{ds}-events'."""
    return template.format(**params)

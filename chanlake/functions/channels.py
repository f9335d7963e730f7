"""Channel identity: labels, peer resolution, names in lake paths, watch URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name patterns on lake file paths; group 1 is the channel name.
#   array layout:        <root>/<yyyy-MM-dd>/<name>_<yyyy-MM-dd>.json, '/' or '\' separated
#   partitioned layout:  .../channel_name=<name>/...
LAKE_NAME_PATTERNS = (
    r"(?:^|[/\\])\d{4}-\d{2}-\d{2}[/\\]([^/\\]+)_\d{4}-\d{2}-\d{2}\.json$",
    r"/channel_name=([^/]+)/",
)


# Compatibility mode: the pattern expects image-store paths with backslashes, and its
# first group is the date, not a name.
AS_WRITTEN_NAME_PATTERN = r"images\\(\d{4}-\d{2}-\d{2})\\(.*?)_(\d{4}-\d{2}-\d{2})\.json"


def channel_label(username: Column, entity_id: Column) -> Column:
    """The username, or the entity id as decimal text when it is NULL or ''."""
    return F.coalesce(F.nullif(username, F.lit("")), entity_id.cast("string"))


def name_from_path(path: Column, patterns=LAKE_NAME_PATTERNS) -> Column:
    """First capture group of the first matching pattern; NULL if none matches
    or the group is empty."""
    return F.coalesce(*[F.nullif(F.regexp_extract(path, p, 1), F.lit("")) for p in patterns])


def url_channel_name(url: Column) -> Column:
    """Channel name named by a watch URL: trimmed, text after the last '/',
    without one leading '@'.  A URL ending in '/' names ''."""
    trimmed = F.regexp_replace(url, r"^\s+|\s+$", "")
    return F.regexp_replace(F.substring_index(trimmed, "/", -1), r"^@", "")

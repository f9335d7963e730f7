"""Behaviour options.

The default follows the evident intent of the pipeline.  ``AS_WRITTEN``
is the compatibility mode for warehouses built by the first loader: only a file's first
message is stored, channel names are never recovered from lake paths, message
id alone keys the fact, an empty fact never fills, and nothing is de-duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from chanlake.functions.channels import AS_WRITTEN_NAME_PATTERN, LAKE_NAME_PATTERNS


@dataclass(frozen=True)
class Options:
    raw_conflict_key: str = "element"        # "element": (file_path, pos); "file": file_path
    name_patterns: tuple = LAKE_NAME_PATTERNS
    fact_key: tuple = ("channel_id", "message_id")
    null_mark_selects: str = "all"           # "all" or "none" when the fact is empty
    dedupe: bool = True


DEFAULT = Options()

AS_WRITTEN = Options(
    raw_conflict_key="file",
    name_patterns=(AS_WRITTEN_NAME_PATTERN,),
    fact_key=("message_id",),
    null_mark_selects="none",
    dedupe=False,
)

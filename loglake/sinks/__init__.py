"""Writers: JSON Lines directories, the transactional log table, line sinks."""

from loglake.sinks.files import write_json_overwrite, write_partitioned_by_day
from loglake.sinks.lake import append_to_table, replace_table_contents
from loglake.sinks.lines import publish_lines

__all__ = [
    "append_to_table",
    "publish_lines",
    "replace_table_contents",
    "write_json_overwrite",
    "write_partitioned_by_day",
]

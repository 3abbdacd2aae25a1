"""All-or-nothing table replacement: new versions are staged, then renamed into place.

Previous versions are retained under `_versions/retired`; the owner must expire them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tradewind.storage.folders import Folder, TemporaryFolder

_COMPLETE_MARKER = "_complete"


@contextmanager
def new_versions(root: Folder) -> Iterator[Folder]:
    """Yield a staging folder whose tables replace those under `root` if the block succeeds."""
    staging_dir = TemporaryFolder(root / "_versions/staged", "tables")
    try:
        yield staging_dir
    except Exception:
        staging_dir.remove()
        raise
    promote_completed_versions(root)
    staging_dir.mark(_COMPLETE_MARKER)
    promote_completed_versions(root)
    staging_dir.remove()


def promote_completed_versions(root: Folder) -> None:
    """Move all fully written versions into place, including any left by an interrupted run."""
    staging_root = root / "_versions/staged"
    for staging_dir in (staging_root / name for name in staging_root.names()):
        if _COMPLETE_MARKER not in staging_dir:
            continue
        for table_name in set(staging_dir.names()) - {_COMPLETE_MARKER}:
            if table_name in root:
                root.move(
                    table_name,
                    root / "_versions/retired",
                    f"{table_name}-{uuid.uuid4().hex}",
                )
            staging_dir.move(table_name, root, table_name)

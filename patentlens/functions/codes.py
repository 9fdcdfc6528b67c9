"""Classification code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ipc_number(
    section: str = "section",
    ipc_class: str = "ipc_class",
    subclass: str = "subclass",
    main_group: str = "main_group",
) -> Column:
    """IPC code as section, class, subclass and main group run together.

    ``G`` + ``06`` + ``F`` + ``12`` gives ``G06F12``.  The parts are joined
    without separator or padding, and a NULL part makes the whole code NULL,
    so incomplete codes form one NULL group rather than a misleading prefix.
    """
    return F.concat(F.col(section), F.col(ipc_class), F.col(subclass), F.col(main_group))

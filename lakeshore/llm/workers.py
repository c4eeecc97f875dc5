"""Getting Python workers ready for rows that hold whole texts."""

from __future__ import annotations

from lakeshore.workspace import ROWS_PER_BATCH, prepare_workers

__all__ = ["ROWS_PER_BATCH", "prepare_workers"]

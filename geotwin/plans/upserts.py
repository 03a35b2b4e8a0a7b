"""Jobs that keep the current-state panel table of reported cells."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geotwin.plans import cell_store
from geotwin.session import read_table, work_dir


def panel_upsert(spark: SparkSession, source_dir: str, table_path: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Merge all reported cells into a current-state table and return its state.

    ``table_path`` defaults to a new folder under the session's shared work
    folder.  The table keeps every merged batch under its ``batch_id``:
    merging a delivery again under the same number changes nothing, and a
    new delivery needs a new number.  A given table therefore needs one.
    """
    if table_path and batch_id is None:
        raise ValueError("a merge into an existing table needs a batch_id, a new one for each delivery")
    table_path = table_path or work_dir(spark, "panel_state", uuid.uuid4().hex)
    cell_store.merge_batch(read_table(spark, source_dir, "account_weeks"), table_path, batch_id or 0)
    return cell_store.current_state(spark, table_path)

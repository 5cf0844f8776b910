"""High watermarks that track each fact's incremental load progress per target table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from dockhand.operators.versions import get_latest_records
from dockhand.runtime import next_monotonic_id, create_small_dataframe
from dockhand.storage import StoragePath

COMMITS_SCHEMA = (
    "entity string, run_id int, commit_id bigint,"
    " previous_mark timestamp_ntz, current_mark timestamp_ntz"
)

_STAGING_TARGET = "staging table"


class WatermarkStore:
    """Stores watermarks: the maximum last-modified timestamp of the rows delivered to a target.

    Each target has its own watermark, so it cannot miss rows when a load omits a script or merge.
    A commit is one small file holding all of an entity's watermarks; the latest commit is current.
    """

    def __init__(self, folder: StoragePath):
        self._folder = folder

    def current(self, entity: str, targets: Sequence[str] = ()) -> datetime | None:
        """Return the minimum watermark across staging and `targets`, or None if any is missing."""
        watermarks = self._marks_of(entity)
        timestamps = [watermarks.get(target) for target in (_STAGING_TARGET, *targets)]
        return min(map(datetime.fromisoformat, timestamps)) if all(timestamps) else None

    def commit(
        self,
        entity: str,
        run_id: int,
        previous: datetime,
        current: datetime,
        targets: Sequence[str] = (),
    ) -> None:
        commit = {
            "entity": entity,
            "run_id": run_id,
            "commit_id": next_monotonic_id(),
            "previous_mark": previous.isoformat(),
            "current_mark": current.isoformat(),
        }
        watermarks = self._marks_of(entity) | dict.fromkeys(
            [_STAGING_TARGET, *targets], current.isoformat()
        )
        commit_path = self._folder / f"{entity}/{commit['commit_id']}.json"
        commit_path.create_json(commit | {"marks": watermarks})

    def history(self) -> DataFrame:
        """Return the latest commit per entity and run. Reprocessing a run replaces its row."""
        spark = self._folder.spark
        if self._folder.exists():
            commits_df = spark.read.json(
                str(self._folder), COMMITS_SCHEMA, recursiveFileLookup=True
            )
        else:
            commits_df = create_small_dataframe(spark, [], COMMITS_SCHEMA)
        return get_latest_records(commits_df, ["entity", "run_id"], "commit_id").drop(
            "commit_id"
        )

    def _marks_of(self, entity: str) -> dict[str, str]:
        commit_paths = (self._folder / entity).glob("[0-9]*.json")
        return commit_paths[-1].read_json()["marks"] if commit_paths else {}

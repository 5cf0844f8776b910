"""Model persistence, so that later runs can score without retraining."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame

from dockhand.sources.stored import StoredTable
from dockhand.storage import StoragePath


@dataclass(frozen=True)
class StoredModel:
    """A fitted MLlib model, plus a table for the parameters whose number grows with the data.

    `fitted` is None if there was insufficient training data.
    """

    fitted: Model | None
    table: DataFrame
    notes: Mapping[str, Any]


class ModelStore:
    """Persists models. Each table version references its fitted model, so both update together."""

    def __init__(self, model_dir: StoragePath, model_class: type[Model]):
        self._folder = model_dir
        self._model_class = model_class
        self._table = StoredTable(model_dir / "table")

    def save(
        self,
        fitted: Model | None,
        build_table: Callable[[Model | None], DataFrame],
        **metadata: Any,
    ) -> StoredModel:
        """Save a model, then build and save its table using the reloaded copy.

        Unlike a freshly fitted model, the copy has no training summary and can be sent to executors.
        """
        name = None
        if fitted is not None:
            name = f"fitted-{uuid.uuid4().hex}"
            fitted.save(str(self._folder / name))
        reloaded = self._load_fitted(name)
        version = self._table.replace(build_table(reloaded), fitted=name, **metadata)
        return StoredModel(reloaded, self._table.read_version(version), version.notes)

    def load(self) -> StoredModel:
        version = self._table.current()
        if version is None:
            raise FileNotFoundError(f"No model has been stored at {self._folder}")
        fitted = self._load_fitted(version.notes["fitted"])
        return StoredModel(fitted, self._table.read_version(version), version.notes)

    def _load_fitted(self, name: str | None) -> Model | None:
        return self._model_class.load(str(self._folder / name)) if name else None

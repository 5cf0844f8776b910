"""Load entity definitions from a TOML file, so tables can be added without code changes.

    scripts = "scripts"             # directory of per-entity post-load SQL, executed on every run

    [database]                      # only needed if an entity is read from a database
    url = "jdbc:postgresql://source.example/erp"
    connections = 16
    options = { user = "loader" }
    options_from_environment = { password = "SOURCE_PASSWORD" }

    [entities.BILLS]
    kind = "fact"                   # or "dimension", or "flat_file"
    database_sql = "SELECT * FROM bills WHERE modified >= :mark"
    slice_by = "bill_id"
    mark_column = "modified"
    text = "unbroken"
    lookback_days = 30
    merge = { key = "bill_id" }     # optional: table, version, ids_per_range

    [entities.SITES]
    kind = "flat_file"
    path = "/deliveries/sites.csv"

A dimension or fact must set exactly one of `table`, `spark_sql` (with `reads`) or `database_sql`.
A flat file may set the expected `header` and the `path` of a file or directory.
`text` sets the default role for string columns and formats IDs and timestamps as strings; `roles`
defines per-column overrides. If neither is set, all columns pass through unchanged.

Each batch overwrites the entity's staging table. `merge` also upserts it into a target table, and
`database_table` truncates and reloads the named table in `[target_database]`, which takes the same
settings as `[database]`. The entity's post-load script runs last. Relative paths are resolved
against the config file's directory.
`keyed_merge` merges a fact using a dimension's surrogate keys; see `SurrogateKeyMerge`.
"""

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from dockhand.operators.filters import MIN_TIMESTAMP
from dockhand.operators.projection import ColumnRole, RolesByType
from dockhand.plans.entity import (
    Entity,
    Extract,
    EntityKind,
    make_database_extract,
    flat_files,
    make_spark_sql_extract,
    make_table_extract,
)
from dockhand.plans.post_load import CopyToDatabase, Upsert, followed_by, with_scripts
from dockhand.plans.surrogates import SurrogateKeyMerge
from dockhand.sources.database import Database
from dockhand.storage import StoragePath

# Config files bundled with the library.
PAYABLES_CONFIG_PATH = f"file:{Path(__file__).with_name('payables.toml')}"
SETTLEMENTS_CONFIG_PATH = f"file:{Path(__file__).with_name('settlements.toml')}"


def load_entities_from_config(config_path: StoragePath) -> list[Entity]:
    """Return the configured entities in file order, with their targets and post-load scripts."""
    config = tomllib.loads(config_path.read_text())
    if unknown_keys := config.keys() - {
        "scripts",
        "database",
        "target_database",
        "entities",
    }:
        raise ValueError(
            f"There are no settings named {', '.join(sorted(unknown_keys))}"
        )
    databases = [
        _build_database(**config[name]) if name in config else None
        for name in ("database", "target_database")
    ]
    entities = []
    for name, entity_config in config.get("entities", {}).items():
        try:
            entities.append(
                _EntitySettings(**entity_config).entity(name, config_path, *databases)
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ValueError(
                f"The settings of the entity {name} are wrong: {error}"
            ) from error
    if "scripts" in config:
        return with_scripts(
            entities, _resolve_config_path(config_path, config["scripts"])
        )
    return entities


def _resolve_config_path(config_path: StoragePath, path: str) -> StoragePath:
    is_absolute = re.match(r"/|[\w+.-]+:/", path)
    config_dir = StoragePath(config_path.spark, config_path.qualified()).parent
    return StoragePath(config_path.spark, path) if is_absolute else config_dir / path


def _build_database(
    options_from_environment: Mapping[str, str] | None = None, **values: Any
) -> Database:
    env_vars = options_from_environment or {}
    if missing_vars := sorted(set(env_vars.values()) - os.environ.keys()):
        raise ValueError(f"The environment lacks {', '.join(missing_vars)}")
    secrets = {option: os.environ[env_var] for option, env_var in env_vars.items()}
    return Database(**values | {"options": values.get("options", {}) | secrets})


@dataclass(frozen=True)
class _EntitySettings:
    kind: str
    table: str | None = None
    spark_sql: str | None = None
    reads: Sequence[str] = ()
    database_sql: str | None = None
    slice_by: str | None = None
    header: Sequence[str] | None = None
    path: str | None = None
    mark_column: str | None = None
    first_mark: datetime = MIN_TIMESTAMP
    text: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)
    lookback_days: float = 0
    merge: Mapping[str, Any] | None = None
    keyed_merge: Mapping[str, str] | None = None
    database_table: str | None = None

    def entity(
        self,
        name: str,
        config_path: StoragePath,
        source_db: Database | None,
        target_db: Database | None,
    ) -> Entity:
        entity = Entity(
            name,
            EntityKind(self.kind),
            self._extract(config_path, source_db),
            self._layout(),
            self.mark_column,
            self.first_mark,
            lookback=timedelta(days=self.lookback_days),
        )
        if self.merge is not None:
            entity = followed_by(
                entity, Upsert(**{"table": name.lower(), **self.merge})
            )
        if self.keyed_merge is not None:
            entity = followed_by(
                entity, SurrogateKeyMerge(**{"table": name.lower(), **self.keyed_merge})
            )
        if self.database_table:
            if target_db is None:
                raise ValueError("database_table needs a [target_database]")
            entity = followed_by(entity, CopyToDatabase(target_db, self.database_table))
        return entity

    def _extract(self, config_path: StoragePath, source_db: Database | None) -> Extract:
        source_count = sum(map(bool, (self.table, self.spark_sql, self.database_sql)))
        if self.kind == EntityKind.FLAT_FILE and not source_count:
            return flat_files(
                self.header, self.path and _resolve_config_path(config_path, self.path)
            )
        if source_count != 1:
            raise ValueError("give exactly one of table, spark_sql and database_sql")
        if self.table:
            return make_table_extract(self.table)
        if self.spark_sql:
            return make_spark_sql_extract(self.spark_sql, self.reads)
        if source_db is None:
            raise ValueError("database_sql needs a [database]")
        return make_database_extract(source_db, self.database_sql, self.slice_by)

    def _layout(self) -> RolesByType | None:
        if not self.text and not self.roles:
            return None
        role_overrides = {
            name: ColumnRole[role.upper()] for name, role in self.roles.items()
        }
        return RolesByType(
            ColumnRole[self.text.upper()] if self.text else ColumnRole.AS_IS,
            role_overrides,
        )

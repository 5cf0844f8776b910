"""Labelled steps of a post-load script. Each step modifies one table using Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame

from dockhand.functions.columns import quoted
from dockhand.operators.merging import MergeRule
from dockhand.plans.changes import IdRangePartitioning, WorkingTable
from dockhand.sources.stored import IDS_PER_RANGE

_DIRECTIVE_PATTERN = re.compile(
    r"^--\s*(action|where|merge by|delete when|stored by|ids per range|ranges of \w+):(.*)",
    re.MULTILINE,
)


class SqlEvaluator(Protocol):
    """Evaluates SQL against the tables visible to a step, plus any additional `tables`."""

    def __call__(self, sql: str, **tables: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class Step:
    """Overwrites `table` with a query result. The table name defaults to the normalised label.

    `layout` partitions the table by id range, so later changes rewrite only affected partitions.
    `ranges` enables partition pruning by mapping an input table to an `other_table.column`. Only
    partitions containing those ids are read, each in full, and the SQL parameter
    `:<table>_ids_per_range` holds the range width.
    """

    label: str
    sql: str
    table: str | None = None
    _: KW_ONLY
    layout: IdRangePartitioning | None = None
    ranges: Mapping[str, str] = field(default_factory=dict)

    @property
    def table_name(self) -> str:
        return re.sub(r"\W+", "_", self.table or self.label).lower()

    def apply(self, table: WorkingTable, evaluate: SqlEvaluator) -> int:
        """Apply the step to the table and return the number of affected rows."""
        return table.replace(evaluate(self.sql), self.layout)

    def _laid_out(self, table: WorkingTable) -> WorkingTable:
        if self.layout:
            table.lay_out(self.layout)
        return table


class Insert(Step):
    """Appends a query result to the table."""

    def apply(self, table: WorkingTable, evaluate: SqlEvaluator) -> int:
        return self._laid_out(table).insert(evaluate(self.sql))


@dataclass(frozen=True, kw_only=True)
class Merge(Step):
    """Upserts a query result on `keys`, updating matched rows only if they differ.

    A source row that satisfies `delete_when` deletes the matching target row instead.
    """

    keys: Sequence[str]
    delete_when: str = "false"

    def apply(self, table: WorkingTable, evaluate: SqlEvaluator) -> int:
        rule = MergeRule(self.keys, self.delete_when)
        return self._laid_out(table).merge(evaluate(self.sql), rule)


@dataclass(frozen=True, kw_only=True)
class Update(Step):
    """Updates rows matching `where`. `sql` is a list of `expression AS column` assignments."""

    where: str = "true"

    def apply(self, table: WorkingTable, evaluate: SqlEvaluator) -> int:
        plan = _plan_row_changes(
            self.table_name, self.where, f"struct({self.sql}\n)", evaluate
        )
        return self._laid_out(table).update(*plan)


class Delete(Step):
    """Deletes rows matching the predicate in `sql`."""

    def apply(self, table: WorkingTable, evaluate: SqlEvaluator) -> int:
        return self._laid_out(table).delete(
            *_plan_row_changes(self.table_name, self.sql, "true", evaluate)
        )


def parse_step_file(table: str, sql: str) -> Step:
    """Parse a step from SQL comment directives. A plain comment on the first line is its label.

    -- action: insert                 or update or delete; defaults to replacing the table
    -- where: total < 0               predicate for an update
    -- merge by: vendor_id, year      merge keys; makes the step a merge
    -- delete when: orders = 0        delete predicate for a merge
    -- stored by: vendor_id           partition key; a merge defaults to one of its keys
    -- ids per range: 100000
    -- ranges of orders: staged_orders.order_id
    """
    directives = {
        name: value.strip() for name, value in _DIRECTIVE_PATTERN.findall(sql)
    }
    first_line = sql.partition("\n")[0]
    has_label = first_line.startswith("--") and not _DIRECTIVE_PATTERN.match(first_line)
    ranges = {
        name.split()[-1]: ids
        for name, ids in directives.items()
        if name.startswith("ranges of")
    }
    options: dict[str, Any] = {
        name.replace(" ", "_"): directives[name]
        for name in ("where", "delete when")
        if name in directives
    }
    if "merge by" in directives:
        options["keys"] = re.findall(r"\w+", directives["merge by"])
    step_types = {
        "replace": Step,
        "insert": Insert,
        "merge": Merge,
        "update": Update,
        "delete": Delete,
    }
    try:
        if directives.keys() & {"stored by", "ids per range"}:
            key = directives.get("stored by") or options["keys"][0]
            options["layout"] = IdRangePartitioning(
                key, int(directives.get("ids per range", IDS_PER_RANGE))
            )
        step_type = step_types[
            directives.get("action", "merge" if "keys" in options else "replace")
        ]
        label = first_line[2:].strip() if has_label else table
        return step_type(
            label, sql.rstrip().removesuffix(";"), table, ranges=ranges, **options
        )
    except (KeyError, TypeError, ValueError) as error:
        raise ValueError(
            f"The comments for {table} do not fit together: {directives}"
        ) from error


def _plan_row_changes(
    table: str, condition: str, new_expr: str, evaluate: SqlEvaluator
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the rows matching `condition` and a function mapping table rows to (old, new) pairs.

    Subqueries always see the full table, even when only some partitions are being rewritten.
    """
    name = quoted(table)
    predicate = f"({condition}\n)"
    changes_sql = f"SELECT struct(*) AS old, CASE WHEN {predicate} THEN {new_expr} END AS new FROM _some AS {name}"
    return evaluate(f"SELECT * FROM {name} WHERE {predicate}"), lambda df: evaluate(
        changes_sql, _some=df
    )

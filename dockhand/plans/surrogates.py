"""Surrogate key assignment for facts, with support for late-arriving dimension members."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import column
from dockhand.operators.joins import lookup, anti_join
from dockhand.operators.merging import MergeRule
from dockhand.operators.ordered import OrderedGroups
from dockhand.operators.projection import RUN_ID
from dockhand.plans.changes import IdRangePartitioning, Transaction, WorkingTable
from dockhand.plans.entity import Attempt
from dockhand.runtime import build_ddl, materialize, create_small_dataframe

# Surrogate key of the default member, assigned to facts with a null foreign key.
NO_MEMBER_KEY = 0


@dataclass(frozen=True)
class SurrogateKeyMerge:
    """Upserts a staged snapshot into a dimension, then upserts a fact delta with surrogate keys.

    The fact's `reference` column refers to the natural key `member_id`. A member missing from the
    dimension is inserted as a placeholder with no attributes, which the first snapshot containing
    it populates without changing any fact rows. Keys are consecutive from 1, ordered by the run
    that created them (`key_run`) and then by id. `arrived_run` is the first run whose snapshot
    contained the member.

    The merge is idempotent, never deletes rows, and commits both tables in one transaction.
    """

    table: str
    key: str
    reference: str
    snapshot_entity: str
    dimension: str
    member_id: str
    member_key: str

    # The snapshot has to be merged even when there are no new facts.
    wants_empty_delta = True

    @property
    def targets(self) -> list[str]:
        return [self.dimension, self.table]

    def __call__(self, attempt: Attempt) -> None:
        run_id = attempt.run.run_id
        delta = attempt.rows().drop(RUN_ID)
        snapshot = attempt.warehouse.staging(self.snapshot_entity).read().drop(RUN_ID)
        transaction = Transaction(attempt.warehouse, run_id=run_id)
        dim_table = transaction.table(self.dimension)

        new_key_count = self._add_keys(dim_table, snapshot, delta, run_id)
        dim_updates = snapshot.withColumn("arrived_run", F.lit(run_id))
        updated_count = dim_table.merge(
            dim_updates, MergeRule([self.member_id], first_wins=["arrived_run"])
        )
        attempt.job.info(
            f"{new_key_count} key(s) made, and {updated_count} member(s) filled in or changed."
        )

        lookup_cols = {self.member_key: self.member_key}
        pruned_dim = dim_table.rows_near(delta.select(column(self.reference)))
        facts = lookup(delta, self.reference, pruned_dim, self.member_id, lookup_cols)
        facts = facts.withColumn(
            self.member_key, F.coalesce(self.member_key, F.lit(NO_MEMBER_KEY))
        )
        merged_count = transaction.table(self.table).merge(facts, MergeRule([self.key]))
        transaction.commit()
        attempt.job.info(f"{merged_count} row(s) merged into {self.table}.")

    def _add_keys(
        self,
        dim_table: WorkingTable,
        snapshot: DataFrame,
        delta: DataFrame,
        run_id: int,
    ) -> int:
        member_id = self.member_id
        member_key = self.member_key
        id_type = snapshot.select(column(member_id)).dtypes[0][1]
        if dim_table.version is None:
            schema = build_ddl(
                {member_key: "bigint", member_id: id_type, "key_run": "int"}
            )
            default_member = create_small_dataframe(
                snapshot.sparkSession, [(NO_MEMBER_KEY, None, None)], schema
            )
            dim_table.replace(default_member, IdRangePartitioning(member_id))

        referenced_ids = delta.select(column(self.reference).cast(id_type))
        ids = (
            snapshot.select(column(member_id)).union(referenced_ids).dropna().distinct()
        )
        new_ids = materialize(anti_join(ids, member_id, dim_table.rows(), member_id))
        (max_key,) = dim_table.rows().agg(F.max(member_key)).first()
        numbered = (
            OrderedGroups.of(new_ids, [], [member_id])
            .running_sum(member_key, F.lit(1))
            .rows
        )
        key_cols = {member_key: F.col(member_key) + max_key, "key_run": F.lit(run_id)}
        return dim_table.insert(numbered.withColumns(key_cols))

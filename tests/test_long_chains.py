"""Rollups and approval routing for reporting chains that span multiple segments."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockhand.definitions import read_definition
from dockhand.operators.chains import SEGMENT_LENGTH
from dockhand.reports.approvals import approval_routing
from dockhand.reports.rollups import spend_by_manager
from tests.support import assert_same_table, parse_timestamp, run_sql

CHAIN_LENGTH = 2 * SEGMENT_LENGTH + 7


@pytest.fixture(scope="module")
def long_chains(tmp_path_factory, sample) -> str:
    """Write branching reporting chains that end in a root, an orphan, or a long cycle."""
    rng, supervisors = random.Random(8), {}
    for head_id, parent_id in (
        (0, None),
        (1000, -1),
        (2000, 2000 + CHAIN_LENGTH - 1),
        (3000, 2005),
    ):
        supervisors |= {head_id + i: head_id + i - 1 for i in range(CHAIN_LENGTH)} | {
            head_id: parent_id
        }
    supervisors |= {4000: 4000, 4001: 4002, 4002: 4001}
    for employee_id in range(5000, 5300):
        supervisors[employee_id] = rng.choice(list(supervisors))
    employee_ids = list(supervisors)
    limits = [None] * 150 + [10.0] * 50 + [20.0, 30.0]
    employees = [
        {"employee_id": employee_id, "supervisor_id": supervisor_id}
        | {"approvallimit": 40.0 if employee_id in (0, 2100) else rng.choice(limits)}
        | {"isinactive": "Yes" if employee_id % 7 == 1 else None}
        for employee_id, supervisor_id in supervisors.items()
    ]
    orders = [
        {
            "transaction_id": order_id,
            "transaction_type": "Purchase Order",
            "created_by_id": buyer_id,
        }
        | {
            "po_approver_id": rng.choice(
                [None, buyer_id, buyer_id - SEGMENT_LENGTH, *employee_ids[::200]]
            )
        }
        | {"total_amount": rng.choice([None, 10, 20, 30, 40, 50]), "exchange_rate": 1}
        | {"visible_at": parse_timestamp("2025-01-01")}
        for order_id, buyer_id in enumerate([*employee_ids, *[2100] * 20, 9999])
    ]
    folder = tmp_path_factory.mktemp("long_chains")
    for name, rows in (("employees", employees), ("transaction_versions", orders)):
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job, steps", [(spend_by_manager, "depth"), (approval_routing, "steps_up")]
)
def test_job_matches_sql_definition(spark, long_chains, job, steps):
    expected = run_sql(read_definition(job.__name__), long_chains)
    assert max(filter(None, expected[steps].to_pylist())) > 2 * SEGMENT_LENGTH
    assert_same_table(job(spark, long_chains).toArrow(), expected)

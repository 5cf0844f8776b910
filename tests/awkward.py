"""Generator for a small source dataset with a high density of edge cases.

All values are synthetic, including the access keys and corrupt files. They are sampled from
small ranges so that ties, duplicates, nulls, cycles and boundary values occur frequently.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "null",
        "NULL",
        "\\N",
        "007",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "\\",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        "\n",
        "tab\there",
        "倉庫 📦",
        '\n"1",',
        "long " * 900,
    ),
]
QUARTER_BOUNDARIES = [
    datetime(year, month, 1) for year in (2024, 2025) for month in (1, 4, 7, 10)
]
OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(minutes=10),
    timedelta(hours=1),
    timedelta(hours=72),
    timedelta(days=-30),
    timedelta(days=90),
]
MASTER_TIMES = [None, datetime(1899, 12, 31), datetime(1900, 1, 1)]
SETUP_LIST_NAMES = (
    "CURRENCIES CLASSES DEPARTMENTS ACCOUNTS VENDOR_TYPES ISBN PRODUCT_CATEGORY ITEM_TYPE"
    " PRODUCT_TYPE PRODUCT_SERIESFAMILY PRODUCT_CLASSIFICATION TAX_ITEMS"
).split()
TRANSACTION_TYPES = (
    ["Purchase Order"] * 5 + ["Bill"] * 4 + ["Bill Payment", "Item Receipt"] * 2
)
EDGE_CASE_TRANSACTION_TYPES = ["Bill Credit", "purchase order", "Purchase Order ", None]
APPROVAL_STATUSES = ["Approved", "Approved", "Approved", "approved", "Rejected", None]
EVENTS = "OPEN EXTRACTSTART EXTRACTEND LANDSTART LANDEND LOADSTART LOADEND ERROR COMPLETED".split()
ENTITIES = [
    "VENDORS",
    "VENDORS",
    "ITEMS",
    "PURCHASE_ORDERS",
    "CUSTOM_FORM",
    "é",
    "",
    None,
]
MESSAGES = [
    "copy 'access_key_id=FAKE1;secret_access_key=fake/2+x' skip 1",
    "access_key_id= secret_access_key=access_key_id=FAKE\tend",
    "Table 'a' has 12 bad rows at 'b\nat line 3'",
    "٣ row(s) affected.",
    "5 row(s) affected.\n",
    None,
    "",
]
VENDOR_HEADER = (
    '"RunID","VENDOR_ID","NAME","BILLADDRESS","ZIPCODE","CREDITLIMIT","PAYMENT_TERMS_ID",'
    '"ISINACTIVE","DATE_LAST_MODIFIED"'
)


def write_edge_case_source(output_dir: Path, like: str, seed: int) -> None:
    """Write all source tables as Parquet, using the schemas of the tables in directory `like`."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    for name, rows in generator.tables().items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        full_rows = [
            {field.name: generator.any_value(field) for field in schema} | row
            for row in rows
        ]
        if name.endswith(
            ("_versions", "job_events", "message_log", "item_subsidiary_map")
        ):
            full_rows += generator.random.choices(full_rows, k=len(full_rows) // 5)
        generator.random.shuffle(full_rows)
        pq.write_table(
            pa.Table.from_pylist(full_rows, schema), output_dir / f"{name}.parquet"
        )


def format_extract_record(*values: object) -> str:
    def quote_field(value: object) -> str:
        return '"' + str(value).replace("\\", "\\\\").replace('"', '\\"') + '"'

    return ",".join("" if value is None else quote_field(value) for value in values)


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng
        self.pick = rng.choice

    def tables(self) -> dict[str, list[dict]]:
        return {
            "transaction_versions": self.versions() + self.close_orders(),
            "vendor_master": [self.vendor(vendor_id) for vendor_id in range(30)],
            "employees": [
                self.node("employee_id", "supervisor_id", employee_id)
                | {
                    "approvallimit": (
                        90 if employee_id < 4 else self.pick([None, 10, 90, 150, 1e6])
                    )
                }
                for employee_id in range(50)
            ],
            "locations": [
                self.node("location_id", "parent_id", location_id)
                for location_id in range(30)
            ],
            "item_master": [
                self.node("item_id", "parent_id", item_id)
                | {"expense_account_id": self.pick([None] * 6 + [1, 99])}
                for item_id in range(60)
            ],
            "item_subsidiary_map": [
                {"item_id": self.random.randrange(65)} for _ in range(150)
            ],
            "subsidiaries": [
                self.node("subsidiary_id", "parent_id", subsidiary_id)
                | (
                    {"name": "Orvane Southern Limited"}
                    if subsidiary_id in (1, 2)
                    else {}
                )
                for subsidiary_id in range(6)
            ],
            "payment_terms": [
                self.master(payment_terms_id=terms_id) for terms_id in range(6)
            ],
            "setup_lists": [
                self.master(list_name=name, list_id=list_id)
                for name in SETUP_LIST_NAMES
                for list_id in range(6)
            ],
            "landed_files": self.vendor_files() + self.flat_files(),
            "job_events": self.events(),
            "message_log": [self.message() for _ in range(600)],
            "vendor_versions": self.record_versions("vendor_id", 12),
            "employee_versions": self.record_versions(
                "employee_id", 25, "supervisor_id"
            ),
            "item_versions": self.record_versions("item_id", 12, "parent_id"),
        }

    def any_value(self, field: pa.Field) -> object:
        if self.random.random() < 0.12:
            return None
        if pa.types.is_integer(field.type):
            return self.random.randrange(7)
        if pa.types.is_floating(field.type):
            return self.pick([0.0, 1.0, 1.0, 2.5, 30.0, -1.0])
        return (
            self.time()
            if pa.types.is_timestamp(field.type)
            else self.pick(EDGE_CASE_STRINGS)
        )

    def time(self, boundaries: list[datetime] = QUARTER_BOUNDARIES) -> datetime:
        return self.pick(boundaries) + self.pick(OFFSETS) + self.pick(OFFSETS)

    def master(self, **values: object) -> dict:
        modified_at = self.pick(MASTER_TIMES + [self.time()] * 5)
        return values | {"date_last_modified": modified_at, "isinactive": self.flag()}

    def flag(self) -> str | None:
        return self.pick(["Yes", "No", "No", "yes", None])

    def node(self, key: str, parent_key: str, node_id: int) -> dict:
        """Generate a child of a recent node (for deep trees), or occasionally a root, orphan or cycle."""
        edge_case_parent = self.pick(
            [None, None, 0, 999, node_id, node_id + 1, node_id + 3]
        )
        recent_parent = max(node_id - self.pick([1, 1, 2, 5]), 0)
        parent_id = (
            None
            if node_id < 2
            else edge_case_parent if self.random.random() < 0.2 else recent_parent
        )
        return self.master(**{key: node_id, parent_key: parent_id})

    def vendor(self, vendor_id: int) -> dict:
        name_chars = list(
            self.pick(["Kelvar Paper", "Orlin Brothers Freight", "Long Name " * 6])
        )
        for _ in range(self.random.randrange(3)):
            name_chars[self.random.randrange(len(name_chars))] = self.pick(
                ["", "x", "q7", "-", "É"]
            )
        return self.master(
            vendor_id=vendor_id,
            name=self.pick(
                ["".join(name_chars)] * 4 + [None, self.pick(EDGE_CASE_STRINGS[:-1])]
            ),
            taxidnum=self.pick(["n/a", "AB-{:05}", "ab {:05}"]).format(
                self.random.randrange(25)
            ),
            phone=self.pick(["", "+1 {:06}", "(1){:06}"]).format(
                self.random.randrange(25)
            ),
            email=self.pick(["É{}@x.test", "é{}@X.TEST\n"]).format(
                self.random.randrange(25)
            ),
        )

    def record_versions(
        self, key: str, num_records: int, parent_key: str = "none"
    ) -> list[dict]:
        return [
            self.node(key, parent_key, record_id)
            | {"visible_at": visible_at, "is_deleted": self.random.random() < 0.12}
            for record_id in range(num_records)
            for visible_at in sorted(
                {QUARTER_BOUNDARIES[0], *(self.time() for _ in range(record_id % 5))}
            )
        ]

    def versions(self) -> list[dict]:
        versions = []
        for txn_id in range(300):
            txn_type = self.pick(TRANSACTION_TYPES + EDGE_CASE_TRANSACTION_TYPES)
            for visible_at in sorted(
                {self.time() for _ in range(self.random.randint(1, 5))}
            ):
                versions.append(
                    {
                        "transaction_id": txn_id,
                        "visible_at": visible_at,
                        "date_last_modified": self.pick(
                            [visible_at] * 6 + [None, QUARTER_BOUNDARIES[0]]
                        ),
                        "transaction_type": self.pick(
                            [txn_type] * 5 + [self.pick(TRANSACTION_TYPES)]
                        ),
                        "created_from_id": self.pick(
                            [None, None, 999, *range(12), txn_id - 1]
                        ),
                        "entity_id": self.pick([None, 1, 1, 1, 2, 3, 99]),
                        "created_by_id": self.pick(
                            [None, 2, 2, 3, self.random.randrange(55)]
                        ),
                        "create_date": self.pick(
                            [None, self.time(), self.time(QUARTER_BOUNDARIES[4:5])]
                        ),
                        "status": self.pick(["Open", "Open", "Closed", None]),
                        "approval_status": self.pick(APPROVAL_STATUSES),
                        "is_intercompany": self.flag(),
                        "external_ref_number": self.pick(
                            ["a-1", "A 1", "á1", "--", "null", None]
                        ),
                        "total_amount": self.pick(
                            [None, 0, -5.125, 9.995, 90, 90, 60, 50_000]
                        ),
                        "amount_unbilled": self.pick([None, 0.0, 0.004, 0.125, 70.0]),
                    }
                )
        return versions

    def close_orders(self) -> list[dict]:
        """Generate one buyer's orders near their approval limit, with gaps at and just over 72 hours."""
        orders, order_time = [], QUARTER_BOUNDARIES[2]
        for txn_id in range(300, 340):
            order_time += self.pick([timedelta(0), timedelta(hours=72)]) + self.pick(
                OFFSETS[:2]
            )
            orders.append(
                {"transaction_id": txn_id, "transaction_type": "Purchase Order"}
                | dict.fromkeys(
                    ["visible_at", "create_date", "date_last_modified"], order_time
                )
                | {"created_by_id": 2, "entity_id": 5, "exchange_rate": 1}
                | {"total_amount": self.pick([45, 45, 90, 90, 90.01])}
            )
        return orders

    def events(self) -> list[dict]:
        events = []
        for job_id in range(150):
            names = self.random.choices(
                EVENTS + ["open", "Error", "loadſtart"], k=job_id % 12
            )
            for name in self.pick([["OPEN"], ["OPEN"], []]) + names:
                open_event_fields = {
                    "runid": self.pick([None, *range(8)]),
                    "entity": self.pick(ENTITIES),
                    "run_mode": self.pick(["Normal"] * 4 + ["Re-Process", None]),
                }
                event_time = self.pick([None] + [self.time(QUARTER_BOUNDARIES[:1])] * 5)
                events.append(
                    {"event_id": len(events), "job_id": job_id}
                    | {"event_name": name, "event_time": event_time}
                    | (
                        open_event_fields
                        if name.upper() == "OPEN"
                        else dict.fromkeys(open_event_fields)
                    )
                )
        return events

    def message(self) -> dict:
        row_count_message = (
            f"{self.pick([0, 3, 9, 9, 27, 28, 10**15])} row(s) affected."
        )
        return {
            "runid": self.random.randrange(3, 10),
            "message_timestamp": self.time(QUARTER_BOUNDARIES[:1]),
            "message_type": self.pick(["error", "ERROR", "Error ", "info"]),
            "message_stage": self.pick(["load", "Load", None]),
            "target_table": self.pick(ENTITIES),
            "message_desc": self.pick([row_count_message, self.pick(MESSAGES)]),
        }

    def vendor_files(self) -> list[dict]:
        files = []
        for batch_index, run_id in enumerate([1, 2, 3, 4, 5, 6, 7, 4]):
            timestamp = QUARTER_BOUNDARIES[min(batch_index, 6)] + timedelta(
                hours=batch_index // 7
            )
            prefix = (
                f"{timestamp:%d-%m-%Y}/VENDORS-RunID-{run_id}-{timestamp:%d%m%Y%H%M%S}"
            )
            for part in range(3):
                content = self.vendor_file(run_id, part, is_old=batch_index == 0)
                if batch_index == 2 or (batch_index, part) == (0, 0):
                    content = [
                        content + b'\n"cut sho',
                        b"",
                        content + b'\n"1","x",,,,,,,',
                    ][part]
                path = f"{prefix}.{part}.csv"
                files.append(
                    {"file_path": path, "modified_at": timestamp, "content": content}
                )
        for path in (
            "01-10-2025/VENDORS_HOLD-RunID-9-01102025000000.0.csv",
            "31-02-2025/VENDORS-RunID-9-31022025000000.0.csv",
            "01-10-2025/VENDORS-RunID-9-01102025000000.0.csv.bak",
        ):
            files.append(
                {
                    "file_path": path,
                    "modified_at": QUARTER_BOUNDARIES[-1],
                    "content": b'"RunID"',
                }
            )
        return files

    def vendor_file(self, run_id: int, part: int, is_old: bool) -> bytes:
        lines = [VENDOR_HEADER.removeprefix('"RunID",') if is_old else VENDOR_HEADER]
        if part == 2 and not is_old:
            lines = [VENDOR_HEADER.lower()]
        for vendor_id in self.random.sample([None, *range(part, 15, 3)], k=4):
            vendor_rng = (
                random.Random(vendor_id or 0)
                if self.random.random() < 0.7
                else self.random
            )
            values = [
                f"{vendor_id / 10}E1" if is_old and vendor_id else vendor_id,
                *(
                    vendor_rng.choice([None, "bad ¤ byte", *EDGE_CASE_STRINGS])
                    for _ in range(3)
                ),
                vendor_rng.choice([None, "1.5E3", "1500", "-0.5"]),
                vendor_rng.choice([None, "4.0" if is_old else "04"]),
                vendor_rng.choice([None, "", "No"]),
                self.pick([None, "2024-02-29 23:59:59", "2023-01-01 00:00:00"]),
            ]
            lines += [
                format_extract_record(*([] if is_old else [run_id]), *values)
            ] * self.pick([1, 1, 2])
        line_end = self.pick(["\n", "\r\n"])
        text = line_end.join(lines) + self.pick([line_end, ""])
        return text.encode().replace("¤".encode(), b"\xe2\x82\xff")

    def flat_files(self) -> list[dict]:
        header = "Custom Form Id,Custom Form Name,Type"
        contents = [
            f'{header}\n007,"a,""b""\r\n\r\nc",back\\\n\n,"",null\r\n,"",null',
            f"{header}\r\n\r\n 1 ,\\N,倉庫\r\n\r\n",
            header,
            f"{header}\n1,two\n",
            f'{header}\n1,a"b,c\n',
            f'{header}\n1,2,"open\n',
            "<html>Sign in again</html>\n",
            "",
        ]
        return [
            {"file_path": f"inbox/CUSTOM_FORM.{part}.csv", "content": content.encode()}
            | {"modified_at": QUARTER_BOUNDARIES[0]}
            for part, content in enumerate(contents)
        ]

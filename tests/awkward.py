"""Generate an edge-case copy of the sample tables that still satisfies their constraints.

Nulls are injected into nullable columns, duplicates are added to tables that allow them, and
handwritten edge cases are appended. All of this data, including the malformed strings, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 6, 25, 12)
MIDNIGHT = datetime(2024, 6, 22)
FIRST_ID = 5_000_000
NULL_FRACTION = 0.03

# Table name -> (key columns, other non-nullable columns, whether duplicate rows are allowed).
TABLE_CONSTRAINTS = {
    "operation_log": (["id", "committed_at"], [], True),
    "run_events": (
        ["event_id"],
        ["event_time", "event_type", "run_id", "system_name"],
        True,
    ),
    "topic_messages": (["topic", "partition_no", "msg_offset"], ["sent_at"], True),
    "baseline_feed": (["file_id", "line_no"], ["received_at"], True),
    "erp_items": (["record_id"], ["changed_at", "doc_type", "item_id"], True),
    "column_catalog": (
        ["scan_date", "table_schema", "table_name", "column_name"],
        ["data_type", "dialect", "ordinal_position"],
        False,
    ),
    "lake_files": (["file_path"], ["is_dir", "modified_at", "size_bytes"], False),
    "queue_entries": (["entry_id"], ["create_date", "queue_name"], False),
    "master_nodes": (["node_id"], ["node_kind"], False),
    "baselines": (["baseline_id"], [], False),
    "promos": (["promo_id"], ["scenario_name"], False),
    "promo_lines": (["line_id"], ["line_kind"], False),
    "cost_rates": (["rate_id"], ["rate_kind"], False),
    "customer": (["c_custkey"], [], False),
    "orders": (["o_orderkey"], [], False),
    "nation": (["n_nationkey"], ["n_name", "n_regionkey"], False),
}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " a ",
        "NA",
        "null",
        "\\N",
        "#h",
        '"',
        '""',
        'q"x',
        '"a"',
        "b\\",
        '\\"',
        "a\x01b",
        '"\x01"',
    ),
    *(
        "\n",
        "\r",
        "l1\nl2",
        "a\r\nb",
        'a"\n"b',
        "x\r",
        "\x00",
        "\N{ZERO WIDTH NO-BREAK SPACE}a",
        "Привет 😀",
    ),
]
RUN_TIMES = [
    *(
        "2023-02-29 10:00:00.0000000 +03:00",
        "1896-02-29 12:00:00.0000000 +00:00",
        "1897-02-29 12:00:00.0000000 +00:00",
    ),
    *(
        "2024-03-10 02:30:00.9999999 -00:00",
        "2024-06-01 24:00:00.0000000 +00:00",
        "0000-01-01 00:00:00.0000000 +00:00",
    ),
    *(
        "1752-12-31 23:59:59.0000000 -05:00",
        "1753-01-01 00:00:00.0000000 +14:00",
        "1900-01-01 01:00:00.0000000 +03:00",
    ),
    *(
        "2024-06-01 10:00:00.0000000 +03:00\n",
        "2024-06-01 10:00:00.0000000 +03:60",
        "2024-06-01 10:00:00",
        "",
        "x",
    ),
]
JSON_VALUES = [
    "1",
    "true",
    '"true"',
    "null",
    '""',
    '"x"',
    '"007"',
    '"1234567890"',
    '["x"]',
    '{"a":"x"}',
    '"a\\"\\n"',
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write an edge-case copy of every table that the jobs read."""
    edge_case_rows = {
        "operation_log": _make_operations(),
        "run_events": _make_events(),
        "topic_messages": _messages(),
        "baseline_feed": _make_feed_lines(),
        "erp_items": _make_erp_items(),
        "lake_files": _make_files(),
        "queue_entries": _make_entries(),
        "master_nodes": _make_nodes(),
        "baselines": _make_baselines(),
        "promos": _make_promos(),
        "promo_lines": _make_lines(),
    }
    for name, (key_cols, non_null_cols, allows_duplicates) in TABLE_CONSTRAINTS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            _inject_nulls(row, key_cols, non_null_cols) for row in table.to_pylist()
        ] + edge_case_rows.get(name, [])
        if allows_duplicates:
            rows += random.Random(name).choices(rows, k=len(rows) // 20)
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _inject_nulls(row: dict, key_cols: list[str], non_null_cols: list[str]) -> dict:
    """Randomly null out nullable fields, seeding by key so that duplicate rows stay identical."""
    rng = random.Random(repr([row[name] for name in key_cols]))
    return {
        name: value
        for name, value in row.items()
        if name in key_cols + non_null_cols or rng.random() >= NULL_FRACTION
    }


def _assign_ids(id_column: str, rows: list[dict], **defaults) -> list[dict]:
    return [{id_column: FIRST_ID + i, **defaults, **row} for i, row in enumerate(rows)]


def _make_operations() -> list[dict]:
    volumes = ["0", "0.0000000001", "-0.5", "9" * 28 + "." + "9" * 10]
    delays = [
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        timedelta(days=3),
    ]
    rows = [
        *({"runtime": text} for text in RUN_TIMES),
        *(
            {"ext_status": text, "params": text, "remark": text}
            for text in EDGE_CASE_STRINGS
        ),
        *({"volume": Decimal(text)} for text in volumes),
        *({"stamp": MIDNIGHT, "committed_at": MIDNIGHT + delay} for delay in delays),
        {"stamp": datetime(1969, 12, 31, 23, 59, 59, 999999)},
        {"stamp": datetime(2024, 3, 10, 2, 30)},
        {"id": 2**62 + 1},
    ]
    return _assign_ids("id", rows, stamp=NOON, committed_at=NOON)


def _make_events() -> list[dict]:
    valid_json = '{"Schema":"s","EntityName":"e","Result":true,"Duration":"5"}'
    payload_parts = [
        *(
            valid_json.replace(old, value)
            for old in ('"s"', "true", '"5"')
            for value in JSON_VALUES
        ),
        *(
            f" {valid_json}\n",
            valid_json + " x",
            valid_json + valid_json,
            f"[{valid_json}]",
            valid_json + "]",
            valid_json.lower(),
        ),
        valid_json.replace('"', "'"),
    ]
    parents = {
        "self": "self",
        "ring a": "ring b",
        "ring b": "ring a",
        "below": "ring a",
        "blank": "",
        "é*~%7E": None,
    }
    parents |= {f"chain {i}": f"chain {i - 1}" for i in range(30)}
    before_start = NOON - timedelta(seconds=1.5)
    rows = [
        *(
            {"event_type": "run_start", "run_id": run, "parent_run_id": parent}
            for run, parent in parents.items()
        ),
        {"event_type": "copy_result", "payload": "||".join(payload_parts)},
        {
            "event_type": "entity_start",
            "schema_name": "s",
            "entity_name": "e",
            "load_method": "FULL",
        },
        *(
            {"event_type": "output_start", "entity_name": name}
            for name in ("dot.", "plain", "a.b.C")
        ),
        {
            "event_type": "output_end",
            "entity_name": "plain",
            "event_time": before_start,
        },
        *({"event_type": "run_end", "success": success} for success in (True, None)),
        *({"event_type": "error", "payload": text} for text in EDGE_CASE_STRINGS),
    ]
    return _assign_ids(
        "event_id", rows, run_id="blank", system_name="odd site", event_time=NOON
    )


def _messages() -> list[dict]:
    valid_json = '{"Filename":"f","SrcPath":"/plain.csv"}'
    values = [
        valid_json.replace(old, value)
        for old in ('"f"', '"/plain.csv"')
        for value in JSON_VALUES
    ]
    reply_delays = [
        timedelta(0),
        timedelta(hours=6),
        timedelta(hours=6, microseconds=1),
        timedelta(microseconds=-1),
    ]
    rows = [
        *(
            {"msg_value": value}
            for value in (
                *values,
                valid_json + "}",
                f"[{valid_json}]",
                valid_json.lower(),
                "{}",
                " ",
            )
        ),
        *(
            {"msg_key": key}
            for key in ("007", " 1", "1\n", "-1", "999999999", "1234567890")
        ),
        *({"topic": "manifest_in", "sent_at": NOON + delay} for delay in reply_delays),
    ]
    return _assign_ids(
        "msg_offset",
        rows,
        topic="manifest_out",
        partition_no=0,
        sent_at=NOON,
        msg_value=valid_json,
    )


def _make_feed_lines() -> list[dict]:
    weeks = [
        "2024-02-30",
        "2024-7-1",
        " 2024-07-01",
        "2024-07-01\n",
        "0000-01-01",
        "2024-07-01T00",
    ]
    quantities = [
        "1,5",
        "1.50",
        "1.5000",
        "1e3",
        "+1",
        "1\r",
        "1\n",
        ".5",
        "1,2.3",
        "999999999.999",
        "0",
        "1234567890",
    ]
    rows = [
        *({"week_text": text} for text in weeks),
        *({"qty_text": text} for text in quantities),
    ]
    key = {
        "client_id": FIRST_ID,
        "product_id": FIRST_ID + 39,
        "week_text": "2024-07-01",
    }
    return _assign_ids(
        "line_no", rows, file_id=FIRST_ID, received_at=NOON, qty_text="2", **key
    )


def _make_files() -> list[dict]:
    move_path = "/lake/odd/raw/2024/{}/dbo/STOCK_MOVE/DELTA/STOCK_MOVE.csv"
    attribute_path = "/lake/odd/raw/2024/{}/dbo/ATTRIBUTE/FULL/ATTRIBUTE.csv"
    bodies = {
        move_path.format(
            "06/01"
        ): "\n\nID|QTY|STAMP\n007|1.2345|2024-06-01 00:00:00.000\n\n7|-1|2024-06-01 00:00:00.000",
        move_path.format(
            "06/02"
        ): "ID|QTY|STAMP\r\n8|1|2024-06-01 00:00:00.000\r\nID|QTY|STAMP\r\n \n",
        move_path.format(
            "06/03"
        ): "\N{ZERO WIDTH NO-BREAK SPACE}ID|STAMP\n9|2024-06-01 00:00:00.000\n",
        move_path.format(
            "06/04"
        ): "STAMP|ID|ID\n2024-06-31 00:00:00.000|1|2\n|1234567890123456789|\n|-1|\n",
        move_path.format("06/05"): "\n\n",
        move_path.format("02/30"): "ID\n1\n",
        attribute_path.format("05/01"): "ID|NAME|#QCCount\n1|a|3\n01|b|3\n2||3\n",
        attribute_path.format("06/02"): "ID|NAME|#QCCount\n1|x|01\n",
        attribute_path.format("06/03"): "ID|NAME\n1|y\n",
        attribute_path.format("06/04"): "ID|#QCCount\n2|2\n3|2\nbroken\n",
        **{
            f"/lake/odd/landing/{name}": name
            for name in ("a.csv.bak", "a.csv.tmp", ".csv", "a.csv.csv", "%41 #?.csv")
        },
        **{
            f"/lake/odd/outbox/{name}": "a\r\n😀"
            for name in ("_x", 'q"\\', "x.gz", "\N{FULLWIDTH TILDE}", "😀")
        },
        **dict.fromkeys(
            ("/lake/../landing/up.csv", f"/lake/odd/landing/{'long' * 70}.csv"), "kept"
        ),
        **dict.fromkeys(
            (
                "bare.csv",
                "/plain.csv",
                "/m/#MAINTENANCE/old/#MAINTENANCE/new",
                "/m/#MAINTENANCE/oldest",
            )
        ),
    }
    files = [
        {"file_path": path, "body": body and body.replace("|", "\x01")}
        for path, body in bodies.items()
    ]
    for fake_large_file in files[::2]:
        fake_large_file["size_bytes"] = 2**40
    folder = {
        "file_path": "/m/#MAINTENANCE/old",
        "is_dir": True,
        "modified_at": datetime(2024, 6, 28, 23, 59),
    }
    return [
        {"is_dir": False, "size_bytes": 5, "modified_at": datetime(2024, 6, 29), **row}
        for row in (*files, folder)
    ]


def _make_nodes() -> list[dict]:
    """Build a 40-node chain rooted at a client, a 30-node cycle with a 10-node tail, and a self-referencing node."""
    parents = [None, *range(39), 69, *range(40, 79), 80]
    kinds = {
        0: "client",
        38: "shipto",
        39: "product",
        50: "product",
        60: "shipto",
        79: "shipto",
        80: "shipto",
    }
    rows = [
        {
            "parent_id": None if parent is None else FIRST_ID + parent,
            "node_kind": kinds.get(i, "branch"),
        }
        for i, parent in enumerate(parents)
    ]
    rows += [
        {"node_kind": "client", "node_code": code}
        for code in (" 007", "7 ", "000", "0 7", "\t7")
    ]
    return _assign_ids(
        "node_id",
        rows,
        disabled=0,
        division=" FOOD ",
        node_name="a\r\nb",
        factor=Decimal("99.9999"),
    )


def _make_erp_items() -> list[dict]:
    rows = [
        *({"customer_id": FIRST_ID + offset} for offset in (0, 38, 45, 60, 79, 80)),
        *(
            {"doc_type": "price", "customer_id": FIRST_ID, "unit_price": Decimal(price)}
            for price in ("9", "0.05")
        ),
    ]
    rows = _assign_ids("item_id", rows, doc_type="delivery")
    rows.append({"item_id": FIRST_ID, "doc_type": "order"})
    defaults = {
        "product_id": FIRST_ID + 39,
        "doc_date": date(2024, 6, 30),
        "qty": Decimal("-0.1"),
        "changed_at": NOON,
    }
    return _assign_ids("record_id", rows, **defaults)


def _make_entries() -> list[dict]:
    rows = [
        {"queue_name": "file", "success": 2},
        {"queue_name": "incident", "node_id": FIRST_ID, "disabled": 1},
        {"queue_name": "lock", "handler_id": "night-0630"},
        {"queue_name": "lock", "promo_id": FIRST_ID + 1},
    ]
    return _assign_ids("entry_id", rows, create_date=NOON, disabled=0)


def _make_baselines() -> list[dict]:
    rows = [
        {
            "week_start": date(2024, 6, 24),
            "input_qty": Decimal("999999999.999"),
            "need_processing": 1,
        },
        {"week_start": date(2024, 6, 26), "sell_in_qty": Decimal("-0.004")},
    ]
    return _assign_ids(
        "baseline_id", rows, client_id=FIRST_ID, product_id=FIRST_ID + 39, disabled=0
    )


def _make_promos() -> list[dict]:
    rows = [
        {
            "product_node_id": FIRST_ID,
            "start_date": date(1900, 1, 1),
            "end_date": date(9999, 12, 31),
        },
        {
            "product_node_id": FIRST_ID + 51,
            "start_date": date(2024, 7, 2),
            "end_date": date(2024, 6, 1),
        },
        {
            "product_node_id": FIRST_ID + 39,
            "start_date": date(2024, 7, 2),
            "end_date": date(2024, 7, 2),
        },
        {"scenario_name": "budget_a", "budget_year": 2024, "deleted_date": NOON},
        *({"promo_name": text} for text in EDGE_CASE_STRINGS),
    ]
    defaults = {
        "scenario_name": "main",
        "client_id": FIRST_ID,
        "uplift_pct": Decimal("-999.99"),
        "disabled": 0,
    }
    return _assign_ids("promo_id", rows, **defaults)


def _make_lines() -> list[dict]:
    """Build lines with unusual references and budgets, then orphan corrections with parent IDs just above the max ID."""

    def make_line(
        kind: str, promo: int | None, parent: int | None = None, **values
    ) -> dict:
        fk_offsets = {"promo_id": promo, "parent_line_id": parent}
        return {
            "line_kind": kind,
            **{
                name: FIRST_ID + offset
                for name, offset in fk_offsets.items()
                if offset is not None
            },
            **values,
        }

    rows = [
        make_line("budget", None, plan_cost=Decimal("-999999999999.99")),
        make_line("budget", 3, plan_cost=Decimal("0.02")),
        make_line("budget", None, 0, plan_cost=Decimal("0")),
        make_line("product", 3, 1),
        make_line("product", 3, 3),
        *(
            make_line("correction", promo, parent)
            for promo, parent in ((3, 3), (None, 3), (0, 3), (3, 4))
        ),
        *(
            make_line("support", promo, budget)
            for promo, budget in (
                (0, 0),
                (1, 0),
                (2, 0),
                (1, 1),
                (3, 1),
                (4, 1),
                (3, 2),
            )
        ),
        *(make_line("product", promo, product_id=FIRST_ID + 39) for promo in (0, 1, 2)),
    ]
    orphans = [
        make_line("correction", 0, 400 + parent, uplift_pct=Decimal(500))
        for parent in range(400 - len(rows))
    ]
    return _assign_ids("line_id", rows + orphans, disabled=0)

"""Small test datasets. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketcast.sources import schemas

NAN, INF = math.nan, math.inf

STORED_SCHEMAS = {
    "purchases": schemas.PURCHASES,
    "purchase_batches": schemas.DELIVERIES | {"purchase_date": "bigint"},
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "submitted_lines": schemas.SUBMITTED_LINES,
    "service_requests": schemas.SERVICE_REQUESTS,
    "drift_baseline": schemas.DRIFT_BASELINE,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}

Tables = dict[str, list[tuple]]


def parse_timestamp(moment: str) -> datetime:
    return datetime.fromisoformat(moment)


def millis(moment: str | datetime) -> int:
    return (
        (parse_timestamp(moment) if isinstance(moment, str) else moment)
        - datetime(1970, 1, 1)
    ) // timedelta(milliseconds=1)


def write_rows(path: Path, schema: schemas.Schema, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema),
        path,
    )


def write_folder(data_dir: Path, tables: Tables) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", STORED_SCHEMAS[name], rows)
    return str(data_dir)


def read_csv_pairs(output_dir: Path) -> list[tuple[int, ...]]:
    """Read a prediction output's CSV part files as sorted tuples, without Spark."""
    assert output_dir.is_dir()
    lines = [
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    return sorted(tuple(map(int, line.split(","))) for line in lines)


def get_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``root_dir``."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


def make_empty_tables() -> Tables:
    return {name: [] for name in STORED_SCHEMAS}


def make_example_tables() -> Tables:
    """Build tables small enough to check by hand. Customer 3 and product 30 have no purchases."""
    return make_empty_tables() | {
        "customers": [(n, 1, "KIOSK", 1.0, 2.0, 1, 1) for n in (1, 2, 3)],
        "products": [
            (n, "Brand", "FIZZY", "SODA", "DAILY", "CAN", 0.5) for n in (10, 20, 30)
        ],
        "purchases": [
            (1, 10, 100, parse_timestamp("2024-12-16"), 2.0),
            (1, 10, 101, parse_timestamp("2024-12-22T23:59:59"), 3.0),
            (1, 20, 101, parse_timestamp("2024-12-22"), -1.0),
            (2, 20, 102, parse_timestamp("2024-12-23"), 0.0),
            (2, 10, 103, parse_timestamp("2024-12-30"), 1.0),
            (1, 20, 104, parse_timestamp("2024-12-31"), 4.0),
        ],
        "purchase_batches": [
            ("batch_t1.parquet", 1, 10, 200, millis("2025-01-02"), 1.0),
            ("batch_t1.parquet", 1, 10, 201, millis("2025-01-03"), 2.0),
            ("batch_t1.parquet", 2, 20, 202, millis("2025-01-03"), 6.0),
            ("batch_t1.parquet", 2, 10, 203, millis("2025-01-04"), -2.0),
        ],
        "submitted_lines": [
            ("pares_pred_batch_t1.csv", line) for line in ("1,10", "1,10", "2,10")
        ],
        "drift_baseline": [("items", 2.5)],
    }


def make_learnable_tables(seed: int = 1) -> Tables:
    """Build tables with a learnable pattern: most sales are kiosks buying cans. Kiosk 13 has no purchase history."""
    rng = random.Random(seed)
    customers = [
        (n, n % 3, ("DINER", "KIOSK")[n % 2], rng.random(), rng.random(), 2, 1)
        for n in range(1, 26)
    ]
    products = [
        (n, f"Brand {n % 3}", "FIZZY", None, "DAILY", ("GLASS", "CAN")[n % 2], 0.5)
        for n in range(101, 109)
    ]
    customers[4] = (5, None, "KIOSK", NAN, INF, None, None)
    buyer_ids = [n for n in range(1, 26) if n != 13]

    def make_purchases(week: int, quantity: float) -> list[tuple]:
        timestamp = parse_timestamp("2024-01-03T10:00") + timedelta(weeks=week)
        pairs = [(c, p) for c in buyer_ids for p in range(101, 109)]
        sales = [
            (c, p, week, timestamp, quantity)
            for c, p in pairs
            if rng.random() < (0.9 if c % 2 and p % 2 else 0.02)
        ]
        return sales + [(c, 101, week, timestamp, 0.0) for c in buyer_ids]

    def make_batch(batch_no: int, quantity: float) -> list[tuple]:
        return [
            (f"batch_t{batch_no}.parquet", c, p, o, millis(d), n)
            for c, p, o, d, n in make_purchases(15 + batch_no, quantity)
        ]

    dirty_purchases = [
        (999, 101, 1, parse_timestamp("2024-03-20"), 2.0),
        (None, 101, 1, parse_timestamp("2024-01-03"), 2.0),
        (1, 102, 1, None, NAN),
    ]
    dirty_deliveries = [
        ("batch_t2.parquet", 777, 888, None, None, -1.0),
        ("batch_t2.parquet", None, 101, 1, 0, None),
    ]
    return make_empty_tables() | {
        "customers": customers,
        "products": products,
        "purchases": [row for week in range(16) for row in make_purchases(week, 2.0)]
        + dirty_purchases,
        "purchase_batches": make_batch(1, 2.0) + make_batch(2, 3.0) + dirty_deliveries,
        "service_requests": [
            (1, parse_timestamp("2024-05-01"), "predict_single", "13", "101", None),
            (2, parse_timestamp("2024-05-01"), "predict_single", "13", "102", None),
            (3, parse_timestamp("2024-05-01"), "recommend_products", "13", None, 2),
            (4, parse_timestamp("2024-05-01"), "buyers_for_product", None, "102", None),
        ],
        "drift_baseline": [("items", 2.0)],
    }


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Build tables that mix typical rows with edge cases, skewed so one customer has a third of the purchase lines."""
    rng = random.Random(seed)

    def maybe_replace(value, *alternatives, rate=0.15):
        return rng.choice(alternatives) if rng.random() < rate else value

    def make_text() -> str | None:
        edge_cases = (
            None,
            None,
            "",
            "a",
            "A ",
            "Café",
            "Café",
            "Ａ",
            "\U0001f964",
            "missing_value",
            "x" * 60_000,
        )
        return maybe_replace(rng.choice("ABC"), *edge_cases, 'say "%s"\\\n', rate=0.5)

    def make_purchase(start_date: str, n_days: int) -> tuple:
        moment = parse_timestamp(start_date) + timedelta(
            days=rng.randrange(n_days),
            milliseconds=maybe_replace(0, 86_399_999, 7, rate=0.6),
        )
        return (
            maybe_replace(
                maybe_replace(rng.randrange(1, 17), 1, rate=0.33), None, 77, -5, 2**62
            ),
            maybe_replace(
                min(rng.randrange(10, 19), rng.randrange(10, 19)),
                None,
                99,
                0,
                rate=0.08,
            ),
            maybe_replace(rng.randrange(200), None),
            maybe_replace(moment, None, rate=0.03),
            maybe_replace(
                float(rng.randint(1, 6)),
                0.0,
                -0.0,
                -2.0,
                None,
                NAN,
                INF,
                -INF,
                1 / 3,
                40.0,
                rate=0.25,
            ),
        )

    def make_delivery(file_name: str, week: int) -> tuple:
        customer_id, product_id, order_id, moment, quantity = make_purchase(
            str(parse_timestamp("2024-12-16") + timedelta(weeks=week)), 21
        )
        return (
            file_name,
            customer_id,
            product_id,
            order_id,
            maybe_replace(moment and millis(moment), 2**62, -(2**62), rate=0.03),
            quantity,
        )

    def make_id_string(key: int) -> str | None:
        edge_cases = (
            None,
            "",
            f" {key} ",
            f"00{key}",
            f"{key}.0",
            f"+{key}",
            f"{key}\n",
            f"\t{key}",
            "１",
            "9" * 19,
            "77",
        )
        return maybe_replace(str(key), *edge_cases, rate=0.35)

    def make_latitude() -> float | None:
        return maybe_replace(rng.uniform(-30, -20), NAN, None, INF, rate=0.3)

    def make_pair_line() -> str:
        c, p = rng.randrange(1, 17), rng.randrange(10, 15)
        edge_cases = (
            "",
            "customer_id,product_id",
            f"{c},{p},1",
            f"{c},",
            f'"{c}",{p}',
            f"-{c},{p}",
            f"{c}.0,{p}",
        )
        return maybe_replace(
            f"{c},{p}",
            f" 0{c} ,\r{p}\r",
            f"{c},{'1' * 19}",
            *edge_cases,
            f"{c},{p}\n",
            rate=0.3,
        )

    batch_numbers = ("0", "1", "2", "002", "10")
    invalid_file_names = (
        "batch_tx.parquet",
        "batch_t11.parquet\n",
        "Batch_t12.parquet",
        "batch_t1234567890.parquet",
        "batch_t3xparquet",
        "batch_t.parquet",
        "batch_t+13.parquet",
        "batch_t14 .parquet",
        "batch_t1５.parquet",
    )
    file_names = [f"batch_t{batch_no}.parquet" for batch_no in batch_numbers] + list(
        invalid_file_names
    )
    deliveries = [
        make_delivery(file_name, week)
        for week, file_name in enumerate(file_names)
        for _ in range(40)
    ]
    deliveries += [
        ("batch_t5.parquet", None, 10, 1, None, -1.0),
        ("batch_t10.parquet", 500, 600, 1, millis("2025-02-03"), 2.0),
        ("batch_t10.parquet", 2, 18, 1, millis("2024-11-05"), 2.0),
        ("batch_t2.parquet", 3, 11, 1, millis("2022-06-01"), 2.0),
    ]
    purchases = [make_purchase("2023-10-02", 457) for _ in range(900)] + [
        (17, 10, 1, parse_timestamp("2024-12-31"), 1.0)
    ]
    routes = (
        "predict_single",
        "predict_single",
        "recommend_products",
        "buyers_for_product",
        "current_week",
    )
    requests = [
        (
            request_id,
            parse_timestamp("2024-12-15T23:59:59") + timedelta(hours=5 * request_id),
            maybe_replace(rng.choice(routes), "Predict_single", rate=0.05),
            make_id_string(rng.randrange(1, 6)),
            make_id_string(rng.randrange(10, 14)),
            rng.choice((None, -1, 0, 1, 3, 2**31 - 1)),
        )
        for request_id in range(200)
    ]
    customers = [
        (
            n,
            maybe_replace(n % 3, None),
            make_text(),
            make_latitude(),
            0.1,
            maybe_replace(n % 4, None),
            None,
        )
        for n in (*range(1, 17), 18)
    ]
    sizes = (0.125, 0.355, 0.375, 1000.0, None, NAN, INF, -INF, -0.001, 2.675, 0.005)
    return {
        "purchases": purchases + purchases[:30],
        "purchase_batches": deliveries + deliveries[::9],
        "customers": [*customers, (17, 9, "LATE TYPE", 5.0, 7.0, 9, 2)],
        "products": [
            (n, make_text(), make_text(), make_text(), None, make_text(), size)
            for n, size in enumerate(sizes, 10)
        ],
        "submitted_lines": [
            (f"pares_pred_batch_t{suffix}.csv", make_pair_line())
            for suffix in ("1", "01", "2", "5", "7", "2_old")
            for _ in range(25)
        ],
        "service_requests": requests + requests[::7],
        "drift_baseline": [("items", 4.4), ("Items", 1.0)],
    }


def make_boundary_value_tables() -> Tables:
    """Extend the edge-case tables with boundary values for IDs, dates, quantities and the batch number."""
    tables = make_edge_case_tables(seed=21)
    min_bigint = -(2**63)
    max_batch_file = "batch_t999999999.parquet"
    tables["purchases"] += [
        (1, 10, 1, parse_timestamp("1969-12-28T23:59:59.500"), 1e12),
        (min_bigint, 2**63 - 1, 1, parse_timestamp("1500-03-01"), 1.0),
        (2, min_bigint, 1, parse_timestamp("2400-02-29"), 1.0),
    ]
    tables["purchase_batches"] += [
        (max_batch_file, 1, 10, 1, millis("0001-01-01"), 2.0),
        (max_batch_file, 2, 11, 1, millis("9999-12-01T23:59:59.999"), 2.0),
        (max_batch_file, 3, 11, 1, -1, 5e-324),
    ]
    tables["products"].append((min_bigint, None, None, None, None, None, 1e25))
    return tables | {"drift_baseline": [("items", NAN)]}

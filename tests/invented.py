"""Synthetic test data, including deliberately malformed IDs and invalid timestamps."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import TABLE_SCHEMAS

NO_BREAK_SPACE = chr(0xA0)
DECOMPOSED_ELAN = f"E{chr(0x301)}lan"
CITY_NAMES = [
    "Arden",
    "arden",
    "Arden ",
    'Bel, "Old"',
    "Élan",
    DECOMPOSED_ELAN,
    "Ясень",
    "St. Ives",
    "Unknown",
]
SEGMENTS = ["Loyal", "loyal", "Deal, seeker", "Unknown", "", None]
CURRENT_VALID_TO_DATE = date(5999, 1, 1)

_NUM_CUSTOMERS = 240
_START_DATE = datetime(2025, 12, 1)


def generate_confounded_customers(
    size: int, effect: float | dict[str, float], seed: int = 0
) -> pd.DataFrame:
    """Generate customers whose pre-period revenue raises both their treatment propensity and their outcome."""
    rng = np.random.default_rng(seed)
    confounder = rng.random(size)
    segment = rng.choice(["a", "b", "c"], size)
    propensity = 0.2 + 0.6 * confounder
    treated = (rng.random(size) < propensity).astype("int32")
    treatment_effect = (
        pd.Series(segment).map(effect).to_numpy()
        if isinstance(effect, dict)
        else effect
    )
    return pd.DataFrame(
        {
            "customer_rk": [f"c{i}" for i in range(size)],
            "revenue_pre": np.round(100 + 1000 * confounder, 2),
            "orders_cnt": rng.integers(1, 8, size),
            "discount_share": rng.choice([0.0, 0.5, 1.0], size),
            "customer_segment": segment,
            "treated": treated,
            "propensity_score": propensity,
            "y": 100
            + 200 * confounder
            + treatment_effect * treated
            + rng.normal(0, 30, size),
        }
    )


def write_edge_case_warehouse(output_dir: Path, seed: int = 1) -> None:
    """Write all tables with skew: one customer has a third of the orders, one business ID a third of the keys."""
    rng = random.Random(seed)
    orders = _generate_orders(rng)
    tables = {
        "store_orders": orders,
        "store_versions": _generate_store_versions(),
        "cities": [
            *enumerate(CITY_NAMES),
            (0, "Arden"),
            (1, "Ясень"),
            (9, None),
            (None, "Nowhere"),
        ],
        "customer_bridge": _generate_customer_bridge(rng),
        "segment_snapshots": _generate_snapshots(rng),
        "campaigns": _campaigns(),
        "receipt_lines": _generate_receipt_lines(rng, orders),
        "order_extracts": _generate_order_extracts(rng),
    }
    for name, rows in tables.items():
        records = [
            dict(zip(TABLE_SCHEMAS[name].names, row, strict=True)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.03 else value


def _random_id_format(rng: random.Random, numeric_id: int) -> str | None:
    if rng.random() < 0.04:
        return rng.choice([None, "", " ", "nan", "None", " nan.0"])
    malformed_formats = [
        "{}.0",
        " {} ",
        "\t{}.0\r\n",
        "{}" + NO_BREAK_SPACE,
        "00{}",
        "{}.0.0",
    ]
    return rng.choice(["{}"] * 12 + malformed_formats).format(numeric_id)


def _generate_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for order_id in range(2**32, 2**32 + 6_000):
        customer_id = 7 if rng.random() < 1 / 3 else rng.randrange(_NUM_CUSTOMERS)
        time_of_day = rng.choice(
            [0, 0, 1, 9_000_000_000, 86_399_999_999, rng.randrange(86_400_000_000)]
        )
        ordered_at = _START_DATE + timedelta(
            rng.randrange(155), microseconds=time_of_day
        )
        promo_code = rng.choice(
            [*[None] * 8, *["THAW26"] * 3, "thaw26", "THAW26 ", "", "ЛЁД", 'a,"b"\n🙂']
        )
        store_id = 0 if rng.random() < 1 / 3 else rng.randrange(26)
        for _ in range(rng.choice([*[1] * 12, 2, 3])):
            cents = rng.choice(
                [
                    0,
                    -500,
                    10_000,
                    10_000,
                    rng.randrange(1, 300_000),
                    rng.randrange(1, 300_000),
                ]
            )
            values = (
                order_id,
                _random_id_format(rng, customer_id),
                ordered_at,
                Decimal(cents) / 100,
                Decimal(rng.choice([0, 0, 5])),
            )
            loaded_at = ordered_at.replace(
                minute=0, second=0, microsecond=0
            ) + timedelta(hours=rng.choice([1, 1, 1, 30, 900]))
            rows.append(
                (
                    *(
                        _maybe_null(rng, value)
                        for value in (*values, promo_code, store_id)
                    ),
                    loaded_at,
                )
            )
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _generate_store_versions() -> list[tuple]:
    current = [
        (store_id, store_id % 10, CURRENT_VALID_TO_DATE) for store_id in range(21)
    ]
    expired = [
        (store_id, (store_id + 1) % 10, date(2025, 6, 30)) for store_id in range(24)
    ]
    duplicates = [(3, 3, CURRENT_VALID_TO_DATE), (4, 5, CURRENT_VALID_TO_DATE)]
    invalid = [
        (21, 77, CURRENT_VALID_TO_DATE),
        (22, None, CURRENT_VALID_TO_DATE),
        (None, 2, CURRENT_VALID_TO_DATE),
        (23, 2, None),
    ]
    return current + expired + duplicates + invalid


def _generate_customer_bridge(rng: random.Random) -> list[tuple]:
    rows = []
    for customer_id in range(_NUM_CUSTOMERS + 10):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            business_id = (
                500
                if customer_id % 3 == 0
                else 1_000 + customer_id + rng.choice([0, 0, 0, 9_000])
            )
            rows.append(
                (
                    _random_id_format(rng, customer_id),
                    _random_id_format(rng, business_id),
                )
            )
    return rows + rows[:20]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    snapshot_dates = [
        date(2025, 11, 1),
        date(2026, 1, 1),
        *(date(2026, 2, day) for day in (1, 26, 27)),
        date(2026, 3, 1),
    ]
    rows = []
    for business_id in [*[500] * 80, *range(1_000, 1_020 + _NUM_CUSTOMERS)]:
        for snapshot_date in rng.choices(snapshot_dates, k=rng.randrange(6)):
            attributes = (
                rng.choice(SEGMENTS),
                rng.choice(["18-24", "55+", None]),
                rng.choice(["F", "f", "", None]),
            )
            rows.append(
                (
                    _random_id_format(rng, business_id),
                    *attributes,
                    _maybe_null(rng, snapshot_date),
                )
            )
    return rows + rows[:30]


def _campaigns() -> list[tuple]:
    def geo_fields(
        treated, control, pre_start="2026-01-05", pre_end="2026-02-20"
    ) -> dict:
        return {
            "treated_cities": treated,
            "control_cities": control,
            "pre_period_start": pre_start,
            "pre_period_end": pre_end,
        }

    def pre_period_fields(pre_start, pre_end) -> dict:
        return {"pre_period_start": pre_start, "pre_period_end": pre_end}

    campaign_specs = [
        (
            "CRM",
            "2026-02-26",
            "2026-03-26",
            {"promo_code": "THAW26", "pre_period_days": 30, "post_period_days": 14},
        ),
        ("CRM", "2026-03-08", "2026-03-31", {"promo_code": "THAW26"}),
        (
            "CRM",
            "2026-02-01",
            "2026-03-01",
            {"promo_code": "ЛЁД", "pre_period_days": 10, "post_period_days": 40},
        ),
        ("CRM", "2026-02-01", "2026-02-10", {}),
        ("CRM", "2025-10-01", "2025-12-10", {"promo_code": "THAW26"}),
        (
            "GLOBAL",
            "2026-03-02",
            "2026-03-15",
            pre_period_fields("2026-01-05", "2026-03-04"),
        ),
        (
            "GLOBAL",
            "2026-04-01",
            "2026-04-01",
            pre_period_fields("2026-02-02", "2026-02-02"),
        ),
        ("GLOBAL", "2026-03-02", "2026-03-15", pre_period_fields(None, "2026-03-01")),
        (
            "GLOBAL",
            "2026-08-01",
            "2026-08-10",
            pre_period_fields("2026-01-05", "2026-03-01"),
        ),
        (
            "GLOBAL",
            "2026-03-02",
            "2026-03-15",
            pre_period_fields("2026-03-01", "2026-01-05"),
        ),
        (
            "GEO",
            "2026-03-01",
            "2026-03-21",
            geo_fields(
                ["Arden", "Élan", "Élan", None], [*CITY_NAMES, "Atlantis", None]
            ),
        ),
        (
            "GEO",
            "2026-04-20",
            "2026-05-20",
            geo_fields(["Ясень"], CITY_NAMES[:4], "2026-03-01", None),
        ),
        ("GEO", "2026-03-01", "2026-03-21", geo_fields(["Arden"], None)),
        ("GEO", "2026-03-01", "2026-03-21", geo_fields(None, CITY_NAMES)),
        ("GEO", "2026-03-01", "2026-03-21", geo_fields(["Arden"], CITY_NAMES, None)),
        ("GEO", "2026-07-01", "2026-07-21", geo_fields(["arden"], CITY_NAMES[3:6])),
        (
            "ITEM",
            "2026-02-01",
            "2026-02-14",
            {"promo_sku_list": ["A", "B", "B", "unsold", None]},
        ),
        (
            "ITEM",
            "2025-11-20",
            "2025-12-14",
            {"promo_sku_list": ["a"], "pre_period_days": 7, "post_period_days": 3},
        ),
        ("ITEM", "2026-02-01", "2026-02-14", {}),
        ("crm", "2026-02-26", "2026-03-26", {"promo_code": "THAW26"}),
    ]
    rows = []
    for campaign_id, (mechanic, start, end, extra_fields) in enumerate(
        campaign_specs, 1
    ):
        values = {
            "campaign_id": campaign_id,
            "mechanic_type": mechanic,
            "promo_name": f"Offer {campaign_id % 7}",
        }
        values |= {"promo_start": start, "promo_end": end, **extra_fields}
        date_columns = [
            name for name in values if name.endswith(("start", "end")) and values[name]
        ]
        values |= {name: date.fromisoformat(values[name]) for name in date_columns}
        rows.append(
            tuple(values.get(name) for name in TABLE_SCHEMAS["campaigns"].names)
        )
    return rows


def _generate_receipt_lines(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    rows = []
    for _ in range(3_000):
        order_id = (
            2**32
            if rng.random() < 1 / 3
            else rng.choice([rng.choice(orders)[0]] * 20 + [5])
        )
        line = (
            order_id,
            rng.choice("AABCDa"),
            Decimal(rng.choice([-199, 199, 250, 1_000])) / 100,
        )
        rows.append(tuple(_maybe_null(rng, value) for value in line))
    return rows


def _generate_order_extracts(rng: random.Random) -> list[tuple]:
    valid_timestamps = [
        "2026-01-27",
        "2026-02-25 23:59:59",
        "2026-03-26T00:00:00",
        " 2026-03-08 02:30:00\t",
        "2026-04-09",
    ]
    invalid_timestamps = [
        None,
        "",
        "2026-02-30 10:00:00",
        "2026-03-05 24:00:00",
        "0000-01-01",
        "2026-03",
        "46079",
        "05.03.2026",
    ]
    keys = [12345678.0, 7.0, 0.0, 9e15, 120.0, None, float("nan"), float("inf")]
    amounts = [12.5, -1.0, None, float("nan")]
    column_values = (
        [1, 2, None],
        keys,
        valid_timestamps * 3 + invalid_timestamps,
        amounts,
        amounts,
        ["THAW26", "", None],
        [*CITY_NAMES, None],
    )
    return [(row_id, *map(rng.choice, column_values)) for row_id in range(400)]

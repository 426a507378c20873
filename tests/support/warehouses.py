"""Small test warehouses. All people, addresses, emails and corrupted lines are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from campaign_engine.columns import BASE_SCORE, OCCASION_FLAGS, OUTCOME, PURCHASE_FLAGS
from campaign_engine.sources.schemas import CUSTOMERS_SCHEMA, TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,4)": pa.decimal128(12, 4),
}

GUEST_ID = 1
N_CUSTOMERS = 420
ONE_MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '""',
    '"',
    "a,b",
    ' "quoted", twice "" ',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "ends\r",
    "back\\slash\\",
    '\\"',
    "#hash",
    "\ttab\t",
    "null",
    "\ufeffmarked",
    "Zoë 澪 😀",
    "00420",
]


def make_arrow_table(name, rows):
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_warehouse(folder, **tables):
    """Write every table as Parquet. Omitted tables are empty, except `scoring_models`."""
    tables.setdefault("scoring_models", make_saved_models())
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_table_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_saved_models():
    def make_model(version, intercept, coefficients, **bounds):
        names = ("coef_base", "coef_1yr", "coef_2yr", "coef_m1", "coef_m2", "coef_m3")
        weights = dict(zip(names, coefficients, strict=True))
        return {"model_version": version, "intercept": intercept, **weights, **bounds}

    return [
        make_model("v0", -3.0, [0.004, 0.35, 0.15, 1.25, 0.86, 0.71]),
        make_model(
            "v1",
            -1.25,
            [0.125, 0.75, 0.5, 0.75, 0.625, -0.125],
            lower_base=0.0,
            upper_base=8.5,
            lower_1yr=math.nan,
            upper_1yr=1.0,
            lower_2yr=0.0,
            upper_2yr=math.nan,
        ),
        make_model(
            "v2", -1.0, [0.03, 1.3, 0.9, 0.5, 0.2, 0.0], lower_m2=1.0, upper_m2=0.5
        ),
    ]


def customer(customer_id, base=2.5, flags=(0, 0, 0, 0, 0), outcome=0, **others):
    features = {BASE_SCORE: base, **dict(zip(PURCHASE_FLAGS, flags, strict=True))}
    return {"customer_id": customer_id, **features, OUTCOME: outcome, **others}


def contact(enterprise_id, **changes):
    """Build a mailable contact record with an address unique to `enterprise_id`."""
    return {
        "enterprise_id": enterprise_id,
        "current_client_cust_id": enterprise_id,
        "update_date": datetime(2025, 1, 1),
        "first_name": "Ada",
        "last_name": "Example",
        "address": f"{enterprise_id} SAMPLE ST",
        "city": "TESTVILLE",
        "state_abbrev": "NC",
        "zip5": "01234",
        "country": "USA",
        "mailable_flag": "Y",
        "address_deliverability_code": "A",
        "deceased_flag": "N",
        "loaded_at": datetime(2025, 1, 2),
        **changes,
    }


def order(order_id, enterprise_id, **changes):
    """Build a valid order totaling 110, dated within the dormancy window."""
    return {
        "order_id": order_id,
        "enterprise_id": enterprise_id,
        "email_address": f"buyer{enterprise_id}@mail.example",
        "order_source": "001",
        "order_date": datetime(2024, 12, 1),
        "merchandise_amount": Decimal("100.00"),
        "shipping_amount": Decimal("10.00"),
        "loaded_at": datetime(2024, 12, 2),
        **changes,
    }


def make_adjustment(order_id, adjustment_type="Cancel"):
    loaded_at = datetime(2025, 1, 1)
    return {
        "original_order_id": order_id,
        "adjustment_type": adjustment_type,
        "loaded_at": loaded_at,
    }


def make_upload_lines(file_name, day, *lines):
    metadata = {"file_name": file_name, "exported_at": datetime(2026, 5, day)}
    return [
        {**metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def make_edge_case_tables(seed=7):
    """Generate warehouse tables with nulls, ties, duplicates, boundary values and hot keys."""
    rng = _RandomDataGenerator(seed)
    orders = _generate_orders(rng)
    order_ids = [row["order_id"] for row in orders] + [None, -5]
    emails = sorted({row["email_address"] or "" for row in orders})
    snapshot_dates = [date(2026, month, 20) for month in (2, 3, 4, 5)]
    return {
        "customer_signals": _generate_customers(rng),
        "upload_lines": _generate_uploads(rng),
        "contact_records": _generate_contacts(rng),
        "order_headers": orders,
        "order_line_items": rng.with_copies(
            {
                "order_id": rng.choice(order_ids) or -1,
                "line_no": 1,
                "sku": rng.mostly(
                    "WRAP", "SUB-1", "SUB-2", "sub-1", "SUB-1 ", None, odds=0.2
                ),
            }
            for _ in range(1500)
        ),
        "order_payments": rng.with_copies(
            {
                "order_id": key,
                "payment_type": rng.mostly("CC", "REP", "rep", None, odds=0.1),
            }
            for key in order_ids
        )
        + [{"order_id": key, "payment_type": "REP"} for key in (None, -5)],
        "order_adjustments": rng.with_copies(
            make_adjustment(
                key,
                rng.choice(["Cancel", "Cancel", "CANCEL", " Cancel", "Refund", None]),
            )
            for key in rng.sample(order_ids, 400)
        )
        + [make_adjustment(None), make_adjustment(-5)],
        "subscription_skus": [
            {"sku": sku} for sku in ("SUB-1", "SUB-1", "SUB-2", "SUB-9", None)
        ],
        "email_safelist": rng.with_copies(
            {
                "email_address": rng.mostly(
                    email, email.upper(), email + " ", None, odds=0.3
                ),
                "file_date": rng.mostly(snapshot_date, None),
            }
            for snapshot_date in snapshot_dates
            for email in rng.sample(emails, len(emails) // 2)
        ),
        "campaign_calendar": _generate_calendar(),
        "campaign_audiences": _generate_audiences(rng),
        "campaign_costs": rng.with_copies(
            {
                "cost_id": key,
                "campaign_id": rng.choice([-1, 0, 1, 4, 5, 99, None]),
                "fixed_cost": rng.choice(
                    [None, Decimal(50), Decimal(50), Decimal("-80.25")]
                ),
                "cost_per_piece": rng.choice([None, Decimal("0.0125")]),
            }
            for key in range(20)
        ),
    }


def make_no_buyer_tables():
    """Build tables for twelve identical customers, all contacted and with no purchases."""
    audience_row = {"campaign_id": 4, "segment": "T", BASE_SCORE: 0.0}
    return {
        "customer_signals": [customer(key, base=0.0) for key in range(12)],
        "contact_records": [contact(key) for key in range(12)],
        "campaign_calendar": _generate_calendar(),
        "campaign_audiences": [
            {**audience_row, "enterprise_id": key} for key in range(12)
        ],
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *rare_values, odds=0.03):
        return self.choice(rare_values) if self.random() < odds else default

    def moment(self, start, end):
        return start + timedelta(hours=self.randrange(24 * (end - start).days))

    def with_copies(self, rows):
        """Duplicate a few rows and add skew by repeating one until it is a third of the table."""
        rows = list(rows)
        rows += self.sample(rows, len(rows) // 20) + [self.choice(rows)] * (
            len(rows) // 2
        )
        self.shuffle(rows)
        return rows


def _generate_customers(rng):
    rows = []
    for customer_id in [*range(1, N_CUSTOMERS), -7, 2**63 - 1, -(2**63)]:
        base, flags = 4.0, [0, 1, 0, 0, 0]
        if rng.random() > 1 / 3:
            base = round(rng.gammavariate(2, 1.8), 4)
            flags = [int(rng.random() < rate) for rate in (0.4, 0.3, 0.2, 0.15, 0.005)]
        outcome = int(rng.random() < 0.05 + 0.02 * base + 0.2 * flags[0])
        rows.append(
            customer(
                customer_id,
                rng.mostly(
                    base, None, math.nan, math.inf, -math.inf, -1.0, 0.0, -0.0, odds=0.1
                ),
                [rng.mostly(flag, None, None, 2, -1, odds=0.01) for flag in flags],
                rng.mostly(outcome, None, 2, -1, odds=0.08),
                **{
                    name: rng.mostly(0, 1, 1, None, odds=0.2) for name in OCCASION_FLAGS
                },
                total_orders_lifetime=rng.mostly(rng.randint(1, 9), None, 2**31 - 1),
                lifetime_value=rng.mostly(
                    round(rng.expovariate(0.003), 2), None, math.nan
                ),
                days_since_last_order=rng.mostly(
                    rng.randint(1, 729), None, 365, 366, odds=0.1
                ),
            )
        )
    outliers = [
        customer(9001, 9e5, outcome=1),
        customer(9002, flags=(0, 0, -(2**31), 0, 0)),
    ]
    return [*rows, *outliers, customer(9003, base=0.0)]


def _generate_uploads(rng):
    def generate_line():
        fields = [str(rng.mostly(rng.randint(300, 500), GUEST_ID, odds=1 / 3))]
        fields += [rng.choice(["2.5", "2.50", "-0", "0.0", "7", "11.25"])]
        fields += [rng.mostly("0", "1", odds=0.1) for _ in range(7)] + [
            "3",
            "120.50",
            "44",
            "1",
        ]
        malformed_values = [
            "",
            "1\n",
            "\t1",
            "9" * 19,
            *"x 1.0 +1 1e3 .5 5. NaN ٣ 01".split(),
        ]
        fields = [
            rng.mostly(field, *malformed_values, f" {field} \r") for field in fields
        ]
        text = ",".join(fields)
        malformed_lines = [
            None,
            "",
            " \r",
            "," * 12,
            text + ",",
            ";".join(fields),
            " customer_id ,x",
        ]
        return rng.mostly(text, *malformed_lines, "00" + text, text + "\r", odds=0.15)

    files = [
        ("b.csv", 9, 150),
        ("é.csv", 9, 40),
        ("z.csv", 9, 40),
        ("a.csv", 3, 60),
        ("c", 1, 0),
    ]
    header = ",".join(CUSTOMERS_SCHEMA)
    overflow_rows = make_upload_lines(
        "huge.csv", 2, f"77,{'9' * 400},0,0,0,0,0,0,0,1234567890,1,1,1"
    )
    return overflow_rows + rng.with_copies(
        row
        for name, day, n_lines in files
        for row in make_upload_lines(
            name, day, header, *(generate_line() for _ in range(n_lines))
        )
    )


def _generate_contacts(rng):
    edge_case_values = {
        "first_name": [None, "", " . ", "\t", "..", "ada", "Ａda", "😀"],
        "last_name": [None, ".", " ", "Éxample"],
        "city": [None, " ", "APO", "apo", "DPO "],
        "state_abbrev": [None, "HI", "hi", "PR", ""],
        "zip5": [None, ""],
        "country": [None, "usa", "CAN"],
        "nixie_flag": ["X", "x", ""],
        "mailable_flag": [None, "N", "y"],
        "address_deliverability_code": [None, "C", "H", "c"],
        "deceased_flag": [None, "Y", "y"],
        "current_client_cust_id": [None, 0],
    }
    edge_case_addresses = [
        None,
        "",
        ".",
        "Unit 4, 12 Head Office Way",
        "19 DEPOT RD",
        "1 mail drop",
    ]
    year_start = datetime(2026, 1, 1)
    rows = []
    for _ in range(900):
        enterprise_id = rng.mostly(
            rng.randrange(2, N_CUSTOMERS + 20),
            GUEST_ID,
            GUEST_ID,
            GUEST_ID,
            None,
            odds=0.3,
        )
        address = rng.mostly(
            f"{enterprise_id} SAMPLE ST", f"{rng.randrange(30)} SHARED LN", odds=0.12
        )
        if enterprise_id and enterprise_id > N_CUSTOMERS - 40:
            address = "1 MAIL DROP"
        loaded_at = rng.moment(datetime(2025, 6, 1), datetime(2026, 6, 1))
        rows.append(
            contact(
                enterprise_id,
                address=rng.mostly(address, *edge_case_addresses),
                address_line_2=rng.choice(EDGE_CASE_TEXTS),
                update_date=rng.mostly(
                    datetime(2025, rng.randint(1, 3), 1), None, odds=0.1
                ),
                loaded_at=rng.mostly(
                    loaded_at, year_start, year_start - ONE_MICROSECOND, odds=0.1
                ),
                **{
                    name: rng.choice(values)
                    for name, values in edge_case_values.items()
                    if rng.random() < 0.015
                },
            )
        )
    return rng.with_copies(rows)


def _generate_orders(rng):
    cutoff_dates = [
        (2024, 6, 1),
        (2025, 5, 1),
        (2025, 6, 1),
        (2026, 6, 1),
        (2025, 4, 22),
        (2024, 2, 29),
    ]
    boundaries = [
        datetime(*day) + offset * ONE_MICROSECOND
        for day in cutoff_dates
        for offset in (-1, 0, 1)
    ]
    edge_case_emails = [
        "a@Corp.Example.x",
        "b@DEPOT.example",
        "c@bigcorp.example",
        "d@corpxexample",
        "",
    ]
    rows = []
    for order_id in range(1, 3600):
        enterprise_id = rng.mostly(
            rng.randrange(2, N_CUSTOMERS + 40), *[GUEST_ID] * 9, None, odds=0.37
        )
        end_date = (
            datetime(2025, 5, 1)
            if enterprise_id and enterprise_id % 3 == 0
            else datetime(2026, 6, 20)
        )
        order_date = rng.moment(datetime(2023, 1, 1), end_date)
        order_date = rng.mostly(order_date, None, *boundaries, odds=0.06)
        email = {
            0: "none@none.example",
            3: f"José{(enterprise_id or 0) // 20}@mail.example",
            6: None,
        }.get((enterprise_id or 0) % 10, f"buyer{enterprise_id}@mail.example")
        load_delay = rng.mostly(
            timedelta(hours=24), timedelta(hours=24) + ONE_MICROSECOND, odds=0.1
        )
        rows.append(
            order(
                order_id,
                enterprise_id,
                email_address=rng.mostly(
                    email, *edge_case_emails, *[email and email.upper()] * 5
                ),
                order_source=rng.mostly("001", None, "008", "8", "600", odds=0.08),
                order_date=order_date,
                merchandise_amount=rng.mostly(
                    Decimal(90), None, Decimal("-20.01"), Decimal(900)
                ),
                shipping_amount=rng.mostly(
                    Decimal(10), None, Decimal("10.01"), odds=0.1
                ),
                loaded_at=(order_date or datetime(2026, 1, 1)) + load_delay,
            )
        )
    return rows


def _generate_calendar():
    windows = [
        ("email", date(2024, 2, 29), date(2024, 3, 31)),
        ("mail", date(2024, 8, 31), date(2024, 11, 30)),
        ("email", date(2024, 8, 31), date(2024, 8, 31)),
        ("Email", date(2024, 11, 29), date(2025, 5, 31)),
        ("email", date(2025, 5, 31), date(2025, 6, 1)),
        ("mail", date(2025, 6, 1), date(2027, 1, 31)),
        ("email", date(2025, 10, 10), date(2025, 8, 1)),
        ("email", date(2026, 1, 9), date(2026, 3, 31)),
        ("email", date(2026, 6, 8), date(2026, 6, 21)),
    ]
    return [
        {
            "campaign_id": key,
            "channel": channel,
            "window_start": start,
            "window_end": end,
        }
        for key, (channel, start, end) in enumerate(windows, start=-1)
    ]


def _generate_audiences(rng):
    audience_sizes = {
        -1: 120,
        0: 400,
        1: 4,
        2: 150,
        3: 1,
        4: 160,
        5: 30,
        6: 120,
        99: 20,
    }
    return rng.with_copies(
        {
            "campaign_id": campaign_id,
            "enterprise_id": enterprise_id,
            "segment": rng.mostly("T", "H", "H", "H", "t", "", odds=0.25),
            BASE_SCORE: rng.mostly(
                round(rng.uniform(0, 10), 1),
                None,
                math.nan,
                math.inf,
                -3.0,
                1e6,
                odds=0.04,
            ),
        }
        for campaign_id, size in audience_sizes.items()
        for enterprise_id in [
            GUEST_ID,
            *rng.sample(range(2, N_CUSTOMERS + 60), size - 1),
        ]
    )

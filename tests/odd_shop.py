"""Generate a small synthetic shop dataset in which nearly every row is an edge case.

Low-cardinality ids and values make duplicates, ties and half-cent amounts common, and any field
may be null. All personal data and malformed JSON are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us")
_LOAD_METADATA_FIELDS = {"source_file": TEXT, "loaded_at": TIME}
_ADDRESS_FIELDS = {"city": TEXT, "street": TEXT, "number": WHOLE, "zipcode": TEXT}
_COLUMNS = {
    "raw_products": {
        **{
            "id": WHOLE,
            "title": TEXT,
            "price": REAL,
            "category": TEXT,
            "description": TEXT,
        },
        **{
            "image": TEXT,
            "rating": pa.struct({"rate": REAL, "count": WHOLE}),
            **_LOAD_METADATA_FIELDS,
        },
    },
    "raw_users": {
        **{"id": WHOLE, "email": TEXT, "username": TEXT},
        **{"name": pa.struct({"firstname": TEXT, "lastname": TEXT}), "phone": TEXT},
        "address": pa.struct(
            {**_ADDRESS_FIELDS, "geolocation": pa.struct({"lat": TEXT, "long": TEXT})}
        ),
        **_LOAD_METADATA_FIELDS,
    },
    "raw_carts": {
        **{"id": WHOLE, "user_id": WHOLE, "date_text": TEXT},
        **{
            "products": pa.list_(pa.struct({"product_id": WHOLE, "quantity": WHOLE})),
            **_LOAD_METADATA_FIELDS,
        },
    },
    "fetched_files": {"file_name": TEXT, "saved_at": TIME, "body": TEXT},
    "api_responses": {
        **{"response_id": WHOLE, "endpoint": TEXT, "run_started_at": TIME},
        **{"page": pa.int32(), "http_status": pa.int32(), "body": TEXT},
    },
    "model_replies": {
        **{"reply_id": WHOLE, "user_id": WHOLE, "model_version": TEXT},
        **{"scored_at": TIME, "predictions": TEXT},
    },
}
SCHEMAS = {name: pa.schema(columns) for name, columns in _COLUMNS.items()}

CATEGORIES = ["toys", "Toys", "toys ", "café", "café", 'a."b', "", "～", "\U0001f600"]
PRICES = [
    0.0,
    -0.0,
    0.005,
    0.015,
    1.005,
    2.675,
    0.1,
    19.99,
    -3.335,
    1234567.891,
    0.000125,
]
DATES = ["2026-02-30", "unknown", "", "1970-01-01T00:00:00Z", "2026-3-04"]
DATES += ["2026-03-02T23:30:00-05:00"]
# This time falls in New York's DST gap, so it does not exist in the tests' session time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 500_000)


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the six input tables as lists of rows, keyed by table name."""
    return _ShopGenerator(seed).tables()


def write(
    output_dir: Path, rows_by_table: dict[str, list[dict]], part: str = "0"
) -> None:
    """Write one Parquet part file to each table's directory."""
    for name, rows in rows_by_table.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), table_dir / f"{part}.parquet"
        )


class _ShopGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "raw_products": self.landed("products", self.product, 150),
            "raw_users": self.landed("users", self.user, 200),
            "raw_carts": self.landed("carts", self.cart, 700),
            "fetched_files": [self.file(i) for i in range(90)],
            "api_responses": [self.response(i) for i in range(70)],
            "model_replies": [self.reply(i) for i in range(300)],
        }

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def product(self) -> dict:
        rating = {
            "rate": self.one_of([4.5, 1.0, float("nan")]),
            "count": self.one_of([0, 7]),
        }
        return {
            "id": self.one_of(range(1, 26)),
            "title": self.one_of(["Kite", "kite"]),
            "price": self.one_of([*PRICES, float("inf"), float("nan")]),
            "category": self.one_of(CATEGORIES),
            "description": self.one_of(["", 'two\nlines "quoted" \\ \U0001f600']),
            "image": self.one_of(["a.jpg", "b.jpg"]),
            "rating": self.maybe(rating),
        }

    def user(self) -> dict:
        name = {
            "firstname": self.one_of(["Ann", ""]),
            "lastname": self.one_of(["Lee", "Öz"]),
        }
        address = {
            "city": self.one_of(["Leeds", "leeds", "Leeds ", ""]),
            "street": self.one_of(["High St"]),
            "number": self.one_of([1, 22]),
            "zipcode": self.one_of(["0010", "10"]),
            "geolocation": self.maybe({"lat": self.one_of(["1.50"]), "long": "-2"}),
        }
        return {
            "id": self.one_of(range(-3, 70)),
            "email": self.one_of(["a@example.com", "b@example.com"]),
            "username": self.one_of(["ann"]),
            "name": self.maybe(name),
            "phone": self.one_of(["1", "2"]),
            "address": self.maybe(address),
        }

    def line(self) -> dict:
        return {
            "product_id": self.one_of(range(28)),
            "quantity": self.one_of(range(-1, 4)),
        }

    def cart(self) -> dict:
        lines = [self.maybe(self.line()) for _ in range(self.randrange(4))]
        cart_date = (
            f"{DST_GAP_TIMESTAMP + timedelta(days=self.randrange(-12, 30)):%Y-%m-%d}"
        )
        return {
            "id": self.one_of(range(2**40, 2**40 + 450)),
            "user_id": self.one_of([1] * 10 + list(range(-3, 110))),
            "date_text": self.one_of([cart_date] * 15 + DATES),
            "products": self.maybe(lines),
        }

    def landed(self, entity: str, make_record, count: int) -> list[dict]:
        file_loads = []
        for _ in range(count // 12):
            extracted_at = DST_GAP_TIMESTAMP + timedelta(
                days=self.choice([*range(-12, 8), 40])
            )
            date_stamp = self.choice(
                [f"{extracted_at:%Y%m%d}"] * 12 + ["20260230", "2026"]
            )
            loaded_at = extracted_at + timedelta(days=self.choice([0, 0, 0, -1, 3]))
            file_loads.append(
                (f"{entity}_{date_stamp}_{self.randrange(2)}.json", loaded_at)
            )
        # Load old and new files together at midnight on the final day, two months later.
        file_loads += [(name, datetime(2026, 6, 30)) for name, _ in file_loads[:3]]
        rows = [
            make_record() | dict(zip(_LOAD_METADATA_FIELDS, self.choice(file_loads)))
            for _ in range(count)
        ]
        return rows + self.sample(rows, count // 10)

    def sloppy(self, value):
        """Simulate a raw API record with API field names, missing fields and wrong types."""
        api_names = {
            "user_id": "userId",
            "date_text": "date",
            "product_id": "productId",
        }
        if self.random() < 0.04:
            return self.choice(["n/a", True, [], {}, 7, " 5", "1e2", '{"id":3}'])
        if isinstance(value, dict):
            retained_fields = {
                key: item for key, item in value.items() if self.random() > 0.05
            }
            return {
                api_names.get(key, key): self.sloppy(item)
                for key, item in retained_fields.items()
            }
        if isinstance(value, list):
            return [self.sloppy(item) for item in value]
        if isinstance(value, int):
            return self.choice(
                [value] * 3 + [str(value), value + 0.5, f"{value}.49", float(value)]
            )
        if isinstance(value, float):
            return (
                self.choice([value, f"{value:.6f}"]) if abs(value) < 1e9 else str(value)
            )
        return value

    def body(self, entity: str, indent: int | None) -> str:
        make_record = {"products": self.product, "users": self.user}.get(
            entity, self.cart
        )
        records = [
            self.maybe(self.sloppy(make_record())) for _ in range(self.randrange(12))
        ]
        payload = json.dumps(records, indent=indent, ensure_ascii=self.random() < 0.5)
        invalid_payloads = [
            payload[:-3],
            payload + "]",
            payload + "[]",
            payload + ",[1]",
        ]
        invalid_payloads += ["", "null", '{"status":"error"}']
        return self.choice([payload] * 25 + [f" {payload}\n"] + invalid_payloads)

    def file(self, file_index: int) -> dict:
        entity = self.choice(
            ["products", "users", "carts"] * 6 + ["Carts", "coupons", "", ".."]
        )
        date_stamp = self.choice(["20260101", "20260310", "20260701"])
        name = f"{entity}_{date_stamp}_{file_index}{self.choice([''] * 9 + [' %41+', '/:x'])}.json"
        name = self.choice(
            [name] * 20 + [f"{name}.tmp", name.replace("_", "-"), name.upper()]
        )
        return {
            "file_name": name,
            "saved_at": DST_GAP_TIMESTAMP,
            "body": self.body(entity, indent=2),
        }

    def response(self, response_id: int) -> dict:
        entity = self.choice(["products", "users", "carts"])
        offset = timedelta(days=self.randrange(2), microseconds=self.randrange(2))
        return {
            "response_id": response_id,
            "endpoint": entity,
            "run_started_at": DST_GAP_TIMESTAMP + offset,
            "page": self.choice([0, 1, 2, 3, 4, 5, 1234567]),
            "http_status": self.one_of([200] * 12 + [199, 399, 400, 503]),
            "body": self.maybe(self.body(entity, indent=None)),
        }

    def reply(self, reply_id: int) -> dict:
        probability_values = [
            0.1235,
            0.5,
            0.0005,
            0,
            1,
            -0.25,
            1e-20,
            0.9995,
            "0.7",
            None,
        ]
        probabilities = {
            name: self.choice(probability_values) for name in self.sample(CATEGORIES, 7)
        }
        prediction = {
            "class": self.one_of([*CATEGORIES, "other", 3]),
            "probability": probabilities,
        }
        payload = json.dumps(prediction, ensure_ascii=self.random() < 0.5)
        invalid_payloads = [payload[:-1], payload + "x", "[]", '{"class":"x"}']
        return {
            "reply_id": reply_id,
            "user_id": self.randrange(-3, 75),
            "model_version": self.choice(["m1", "m2"]),
            "scored_at": DST_GAP_TIMESTAMP + timedelta(hours=self.randrange(60)),
            "predictions": self.one_of([payload] * 20 + invalid_payloads),
        }

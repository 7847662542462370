"""Generators for small edge-case datasets. All names, numbers and malformed files are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schema import CUSTOMER_FIELDS, CUSTOMER_TYPES, LINE_FIELDS

_FILE_FIELDS = [
    ("upload_id", pa.int64()),
    ("upload_date", pa.date32()),
    ("content", pa.string()),
]
_ARRIVAL_FIELDS = [("seq", pa.int64()), ("batch_date", pa.date32())]
_CUSTOMER_FIELDS = [(name, pa.string()) for name in CUSTOMER_TYPES]
_LINE_FIELDS = [
    ("order_id", pa.string()),
    ("mobile_number", pa.string()),
    ("order_date_time", pa.timestamp("us")),
    ("sku_id", pa.string()),
    ("sku_count", pa.int32()),
    ("total_amount", pa.decimal128(18, 2)),
]
SCHEMAS = {
    "customer_files": _FILE_FIELDS,
    "order_files": _FILE_FIELDS,
    "raw_customers": _ARRIVAL_FIELDS
    + [(name, pa.string()) for name in CUSTOMER_FIELDS],
    "raw_order_lines": _ARRIVAL_FIELDS + [(name, pa.string()) for name in LINE_FIELDS],
    "master_customers": _CUSTOMER_FIELDS,
    "master_order_lines": [("row_no", pa.int64()), *_LINE_FIELDS],
    "warehouse_customers": _CUSTOMER_FIELDS,
    "warehouse_orders": [*_LINE_FIELDS, ("customer_id", pa.string())],
}

CUSTOMER_IDS = [f"C{number}" for number in range(40)] + [
    "c1",
    "C1 ",
    " C2",
    "Ç3",
    "\U0001f600",
    "\uff5e",
]
ORDER_IDS = [f"O{number}" for number in range(150)] + ["o1", "O1 ", "O'2", 'O"3']
MOBILES = ["5550000000"] * 10 + [f"555000{number:04d}" for number in range(1, 16)]
MOBILES += [None, "", "05550000001", "915550000002", "777", "५५५"]
NAMES = [
    None,
    "",
    "Ann Lee",
    "Ann Lee",
    "Anne Lee",
    "Ann Le",
    "Änn Lee",
    "An\U0001f600 Lee",
    "ann lee",
    "A",
    "B",
]
NAMES += [
    'Bo "B" Li',
    "Li, Bo",
    "Back\\Slash\\",
    "Two\nLines",
    "Cr\rOnly",
    "Cr\r\nLf",
    " Padded\t",
    "NA",
    "#Hash",
]
REGIONS = ["North"] * 4 + ["South", "north", "North ", "Unknown", "", None]
SKUS = [f"S{number}" for number in range(9)] + ["s1", "", None]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "-5.25", "10", "10", "10", "19.99", "250.50", "9999999999.99"]),
]
TIMES = [
    datetime(2024, 9, 1, 9, 30),
    datetime(2024, 9, 1, 9, 29, 59, 999999),
    datetime(2024, 8, 2, 9, 30),
    datetime(2024, 9, 1, 9, 40),
    datetime(2024, 9, 1, 9, 50),
    datetime(2024, 9, 1, 10, 0, 0, 1),
    datetime(2024, 9, 1),
    datetime(2024, 10, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 8, 31, 12),
    datetime(2025, 2, 1),
]

NULL_VALUES = [None, "", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]
RAW_MOBILES = MOBILES + ["+91 555-000-0002", "(555) 0000003", "none", " ", "NA", " NA"]
RAW_NAMES = NAMES + [
    "  ann o'neil ",
    "ANNE-MARIE 3RD",
    "\u00a0éva\u3000",
    "\u2003",
    "иван  петров",
    "मीरा rao",
]
RAW_REGIONS = REGIONS + [" south-EAST\u00a0", "null", " "]
RAW_TIMES = [time.isoformat() for time in TIMES] + [
    "2024-11-02 08:00",
    "2024-11-20",
    " 2024-11-01T09:30:00 ",
    "2024-10-07T09:30:00Z",
    "2024-11-03T01:30:00.1234569+05:30",
    "2024-10-31T23:59:59-08:00",
    "2024-02-30T10:00:00",
    "2024-10-01T24:00:00",
    "2024-10-01T10:00Z",
    "2024-10-01+05:30",
    "2024-10-01T10",
    "2024-1-5",
    "01/10/2024 10:00",
    "0000-01-01",
    "2024",
    "now",
    "NaN",
    None,
]
RAW_NUMBERS = [
    "1",
    "2",
    "2.0",
    "2.5",
    "-2.5",
    " 3 ",
    "+4",
    "1e2",
    ".5",
    "7.",
    "1.005",
    "-0.004",
    "1,234.00",
]
RAW_NUMBERS += ["two", "inf", "٣", "99999999999", "1e40", "1d", "0x10", "NA", None]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to the data directory as Parquet. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def csv_text(columns, records, newline="\n") -> str:
    def escape_field(value) -> str:
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if any(char in text for char in ',"\r\n')
            else text
        )

    return newline.join(",".join(map(escape_field, row)) for row in [columns, *records])


def xml_text(columns, records, comment="", id_as_attribute=False) -> str:
    def serialize_order(record) -> str:
        values = {
            name: value for name, value in zip(columns, record) if value is not None
        }
        attribute = ""
        if id_as_attribute and "order_id" in values:
            attribute = f" order_id={quoteattr(values.pop('order_id'))}"
        children = "".join(
            f"<{name}>{escape(value)}</{name}>" for name, value in values.items()
        )
        return f"<order{attribute}>{children}</order>"

    return (
        "<orders>\n"
        + f"\n{comment}".join(map(serialize_order, records))
        + "\n</orders>"
    )


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self) -> datetime:
        if self.random.random() < 0.5:
            return self.pick(TIMES)
        return datetime(2024, 6, 1) + timedelta(hours=self.random.randrange(24 * 125))

    def customers(self) -> list[tuple]:
        customer_ids = self.random.sample(CUSTOMER_IDS, 38)
        return [
            (customer_id, self.pick(NAMES), self.pick(MOBILES[8:]), self.pick(REGIONS))
            for customer_id in customer_ids
        ]

    def line(self, order_id: str) -> tuple:
        sku_count = self.pick([None, -1, 0, 1, 1, 2, 5])
        return (
            order_id,
            self.pick(MOBILES),
            self.time(),
            self.pick(SKUS),
            sku_count,
            self.pick(AMOUNTS),
        )

    def order(self, order_id: str) -> tuple:
        order_id, mobile, order_time, *rest = self.line(order_id)
        customer_id = self.pick(CUSTOMER_IDS[:20] + ["C0"] * 12 + [None, "gone"])
        return (
            order_id,
            mobile,
            None if self.random.random() < 0.05 else order_time,
            *rest,
            customer_id,
        )

    def raw_customer(self) -> tuple:
        value_pools = (
            CUSTOMER_IDS + ["C90", "C91"] + NULL_VALUES[:4],
            RAW_NAMES,
            RAW_MOBILES,
            RAW_REGIONS,
            ["gold", *NULL_VALUES],
        )
        return tuple(map(self.pick, value_pools))

    def raw_line(self) -> tuple:
        order_ids = (
            ORDER_IDS[:30] + [f"N{number}" for number in range(30)] + NULL_VALUES[:4]
        )
        mobiles = RAW_MOBILES + [f"555000009{number}" for number in range(3)]
        return tuple(
            map(
                self.pick,
                (
                    order_ids,
                    mobiles,
                    RAW_TIMES,
                    SKUS,
                    RAW_NUMBERS,
                    RAW_NUMBERS,
                    ["a&b", *NULL_VALUES],
                ),
            )
        )

    def batch(self, make_record, size: int) -> list[tuple]:
        """Generate records, then append updates and duplicates so that some arrive as versions A, B, A."""
        records = [make_record() for _ in range(size)]
        return (
            records
            + [(*record[:-1], "changed") for record in records[:4]]
            + records[:6]
        )

    def batches(self, make_record, size: int) -> list[tuple]:
        batch_dates = [
            date(2024, 10, 1),
            date(2024, 10, 2),
            date(2024, 10, 20),
            date(2024, 11, 1),
            date(2024, 11, 5),
        ]
        self.random.shuffle(batch_dates)
        dated_rows = [
            (batch_date, *record)
            for batch_date in batch_dates
            for record in self.batch(make_record, size)
        ]
        rows = [(3 * seq, *row) for seq, row in enumerate(dated_rows)]
        return self.random.sample(rows, len(rows))

    def projected(
        self, fields, make_record, dropped_column: str | None
    ) -> tuple[list[str], list[list]]:
        columns = [
            name
            for name in self.random.sample(fields, len(fields))
            if name != dropped_column
        ]
        return columns, [
            [record[fields.index(name)] for name in columns]
            for record in self.batch(make_record, 10)
        ]

    def customer_file(self, upload_id: int) -> str:
        dropped_column = {2: "mobile_number", 3: "region"}.get(upload_id)
        text = csv_text(
            *self.projected(CUSTOMER_FIELDS, self.raw_customer, dropped_column),
            self.pick(["\n", "\r\n", "\n\n"]),
        )
        return {4: "", 5: "\ufeff" + text, 6: text + "\nC7\n"}.get(upload_id, text)

    def order_file(self, upload_id: int) -> str:
        dropped_column = {
            6: "sku_id",
            7: "order_date_time",
            12: "sku_id",
            14: "sku_id",
        }.get(upload_id)
        comment = {
            8: "<!-- a -- b -->",
            9: "<!-- <order><order_id>X</order_id></order> -->",
        }.get(upload_id, "")
        text = xml_text(
            *self.projected(LINE_FIELDS, self.raw_line, dropped_column),
            comment,
            upload_id % 3 == 0,
        )
        return {10: text[:-30], 11: "<orders/>", 14: text + "&"}.get(upload_id, text)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all eight tables from low-cardinality values so that keys, timestamps and amounts often collide."""
    generator = _EdgeCaseGenerator(seed)
    new_customers = [
        (f"F{number}", "New Face", f"555000009{number}", "East") for number in range(3)
    ]

    def make_file_rows(make_content, missing_upload_id: int) -> list[tuple]:
        return [
            (upload_id, date(2024, 10, 1 + upload_id), make_content(upload_id))
            for upload_id in range(18)
            if upload_id != missing_upload_id
        ]

    return {
        "customer_files": make_file_rows(generator.customer_file, missing_upload_id=15),
        "order_files": make_file_rows(generator.order_file, missing_upload_id=16),
        "raw_customers": generator.batches(generator.raw_customer, 25),
        "raw_order_lines": generator.batches(generator.raw_line, 80),
        "master_customers": generator.customers() + new_customers,
        "master_order_lines": [
            (2 * i, *generator.line(generator.pick(ORDER_IDS[:90] + ["O0"] * 5)))
            for i in range(400)
        ],
        "warehouse_customers": generator.customers(),
        "warehouse_orders": [
            generator.order(order_id)
            for order_id in ORDER_IDS[20:] + [f"W{n}" for n in range(250)]
        ],
    }

"""Naive row-by-row reference implementation of the upload pipeline, used to verify the Spark jobs."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from tests.support.odd_tables import SCHEMAS, NULL_VALUES
from tillbook.schema import CUSTOMER_FIELDS, CUSTOMER_TYPES, LINE_FIELDS, LINE_TYPES


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv(content: str) -> tuple[list[str], list[dict]]:
    rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ]
    header = rows[0] if rows else []
    return header, [
        {name: value or None for name, value in zip(header, row)} for row in rows[1:]
    ]


def read_xml(content: str) -> list[dict] | None:
    """Parse order records from an XML document, or return None if it is malformed."""
    try:
        root = minidom.parseString(content).documentElement
    except ExpatError:
        return None
    records = []
    for order in (node for node in root.childNodes if node.nodeName == "order"):
        raw_values = dict(order.attributes.items())
        for child in (
            node for node in order.childNodes if isinstance(node, minidom.Element)
        ):
            raw_values[child.tagName] = "".join(
                node.data for node in child.childNodes if isinstance(node, minidom.Text)
            )
        records.append(
            {name: text.strip(" \t\r\n") or None for name, text in raw_values.items()}
        )
    return records


def parse_time(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(?P<offset>Z|[+-]\d\d:\d\d)?)?)?"
    match = re.fullmatch(pattern, (text or "").strip(" "), re.ASCII)
    try:
        return match and datetime.fromisoformat(
            match[0].removesuffix(match["offset"] or "")
        )
    except ValueError:
        return None


def parse_number(
    text: str | None, quantum: str, min_value: Decimal | int, max_value: Decimal | int
) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    ):
        return None
    if Decimal(text).copy_abs() > 10**20:
        return None
    value = Decimal(text).quantize(Decimal(quantum), ROUND_HALF_UP)
    return value if min_value <= value <= max_value else None


def parse_amount(text: str | None) -> Decimal | None:
    return parse_number(
        text, "0.01", Decimal("-9999999999999999.99"), Decimal("9999999999999999.99")
    )


def parse_count(text: str | None) -> int | None:
    value = parse_number(text, "1", -(2**31), 2**31 - 1)
    return None if value is None else int(value)


def normalize_name(text: str | None) -> str | None:
    return (text or "").strip().title() or None


def clean(records: list[dict], fields: tuple[str, ...]) -> list[dict]:
    rules = {
        "mobile_number": lambda text: text and "".join(filter(str.isdecimal, text)),
        "customer_name": normalize_name,
        "region": normalize_name,
        "order_date_time": parse_time,
        "sku_count": parse_count,
        "total_amount": parse_amount,
    }
    valid_rows = []
    for record in records:
        row = {
            name: None if record.get(name) in NULL_VALUES else record[name]
            for name in fields
        }
        row |= {name: rule(row[name]) for name, rule in rules.items() if name in row}
        required_values = [
            row[fields[0]],
            row["mobile_number"],
            row.get("order_date_time", ""),
        ]
        if None not in required_values and row not in valid_rows:
            valid_rows.append(row)
    return valid_rows


def verdicts(data_dir: str) -> list[dict]:
    """Return each upload's validation status and the records from both of its files, ordered by upload ID."""
    csv_files, xml_files = (
        {row["upload_id"]: row["content"] for row in table(data_dir, name)}
        for name in list(SCHEMAS)[:2]
    )
    results = []
    for upload_id in sorted(csv_files | xml_files):
        header, customers = read_csv(csv_files.get(upload_id, ""))
        lines = read_xml(xml_files.get(upload_id, ""))
        line_columns = {name for line in lines or [] for name in line}
        errors = {
            "missing_customers": upload_id not in csv_files,
            "missing_orders": upload_id not in xml_files,
            "malformed_xml": lines is None,
            "customer_columns": ",".join(
                sorted({"customer_id", "mobile_number"} - set(header))
            ),
            "order_columns": ",".join(
                sorted({"order_id", "mobile_number", "order_date_time"} - line_columns)
            ),
        }
        status = next((name for name, error in errors.items() if error), "accepted")
        results.append(
            {
                "upload_id": upload_id,
                "status": status,
                "missing_columns": (
                    errors[status] if status.endswith("columns") else None
                ),
                "customer_rows": len(customers),
                "order_rows": len(lines or []),
                "customers": customers,
                "lines": lines,
                "has_sku": "sku_id" in line_columns,
            }
        )
    return results


def _deduplicate_keep_last(rows: list[dict], *key: str) -> list[dict]:
    last_index_by_key = {
        tuple(row[name] for name in key): index for index, row in enumerate(rows)
    }
    return [rows[index] for index in sorted(last_index_by_key.values())]


def build_expected_masters(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Merge accepted uploads sequentially and return both master tables in arrival order."""
    customers = table(data_dir, "master_customers")
    lines = sorted(
        table(data_dir, "master_order_lines"), key=lambda line: line["row_no"]
    )
    for upload in verdicts(data_dir):
        if upload["status"] == "accepted":
            lineage = {"upload_id": upload["upload_id"]}
            customers += [
                row | lineage for row in clean(upload["customers"], CUSTOMER_FIELDS)
            ]
            lines += [row | lineage for row in clean(upload["lines"], LINE_FIELDS)]
            customers = _deduplicate_keep_last(customers, "customer_id")
            lines = _deduplicate_keep_last(
                lines, "order_id", *(["sku_id"] if upload["has_sku"] else [])
            )
    return customers, lines


def build_expected_warehouse(
    data_dir: str, customers: list[dict], lines: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Upsert the given master tables row by row and return both warehouse tables."""
    customers_by_id = {
        row["customer_id"]: row
        for row in table(data_dir, "warehouse_customers") + customers
    }
    customer_id_by_mobile = {
        customers_by_id[key]["mobile_number"]: key
        for key in sorted(customers_by_id)
        if customers_by_id[key]["mobile_number"]
    }
    orders_by_id = {row["order_id"]: row for row in table(data_dir, "warehouse_orders")}
    for line in lines:
        customer_id = customer_id_by_mobile.get(line["mobile_number"])
        orders_by_id[line["order_id"]] = {name: line[name] for name in LINE_TYPES} | {
            "customer_id": customer_id
        }
    return [
        {name: row[name] for name in CUSTOMER_TYPES} for row in customers_by_id.values()
    ], list(orders_by_id.values())


def as_tuples(table_name: str, records: list[dict]) -> list[tuple]:
    """Convert records to tuples matching the table's schema, using the list index as row_no."""
    numbered_records = (
        record | {"row_no": index} for index, record in enumerate(records)
    )
    return [
        tuple(record[column] for column, _ in SCHEMAS[table_name])
        for record in numbered_records
    ]

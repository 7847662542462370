"""Warehouse SQL queries with named parameters."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tillbook.functions.dates import trailing_cutoff
from tillbook.operators.columns import union_all
from tillbook.operators.ranking import validate_limit
from tillbook.schema import Warehouse

TOP_CUSTOMERS_SQL = """
WITH spend AS (
    SELECT customer_id, sum(total_amount) AS spent
    FROM warehouse_orders
    WHERE order_date_time >= CAST(:cutoff AS TIMESTAMP_NTZ)
    GROUP BY customer_id
),
best AS (
    SELECT * FROM spend JOIN warehouse_customers USING (customer_id)
    ORDER BY spent DESC NULLS LAST, customer_id
    LIMIT :row_limit
)
SELECT
    :tz AS tz,
    CAST(:cutoff AS TIMESTAMP_NTZ) AS cutoff,
    CAST(row_number() OVER (ORDER BY spent DESC NULLS LAST, customer_id) AS BIGINT) AS position,
    customer_id, customer_name, mobile_number, region,
    CAST(spent AS DOUBLE) AS total_spend
FROM best
"""


class TopCustomersRequest(NamedTuple):
    """A request for the top ``limit`` customers by spend over the last 30 days in time zone ``tz``."""

    tz: str
    limit: int


def run_statement(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query over ``warehouse_customers`` and ``warehouse_orders``, binding ``:name`` markers.

    Spark binds the values as literals, so they are never parsed as SQL. The two table names are CTEs
    scoped to this statement, so existing session views are unaffected.
    """
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return warehouse.orders.sparkSession.sql(
        "WITH warehouse_customers AS (TABLE {customers}), warehouse_orders AS (TABLE {orders})\n"
        f"({query}\n)",
        args=dict(parameters or {}),
        customers=warehouse.customers,
        orders=warehouse.orders,
    )


def query_top_customers(
    warehouse: Warehouse,
    requests: Iterable[TopCustomersRequest],
    now: datetime | None = None,
) -> DataFrame:
    """Run the top customers query for each request as of the same instant ``now``, and union the results."""

    def build_parameters(request: TopCustomersRequest) -> dict[str, Any]:
        cutoff = trailing_cutoff(now, request.tz)
        return {
            "tz": request.tz,
            "cutoff": cutoff.isoformat(),
            "row_limit": validate_limit(request.limit),
        }

    return union_all(
        run_statement(warehouse, TOP_CUSTOMERS_SQL, build_parameters(request))
        for request in requests
    )

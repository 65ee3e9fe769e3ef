"""Small edge-case warehouse tables. All data, including the malformed text, is synthetic."""

import datetime as dt
import json
import math

from tests.rows import (
    audit_record,
    customer_row,
    delivery_row,
    export_row,
    order_header_row,
    instant,
    order_line_row,
    product_row,
    run,
    stored,
    supplier_row,
    make_vector,
)

HUGE_ID = 2**62 + 3
HOUR = dt.timedelta(hours=1)

_SUPPLIERS = [
    supplier_row(1),
    supplier_row(4),
    supplier_row(5, "orchard"),
    supplier_row(HUGE_ID, "Idle Farm"),
]

_PRODUCTS = [
    product_row(1, "Blood Orange", brand="Kofresh", embedding=make_vector(1.0)),
    product_row(
        2,
        "ORANGE, Bitter",
        "citrus",
        brand="",
        supplier_id=4,
        embedding=make_vector(3.0, 0.3),
    ),
    product_row(3, "Açaí Rosé", "Berries", supplier_id=99, embedding=make_vector()),
    product_row(4, "Never Sold", "Tropical ", embedding=make_vector(math.nan)),
    product_row(
        5,
        "Only Stored 100%",
        "Melon",
        supplier_id=5,
        shelf_life_days=0,
        embedding=[1.0, 2.0],
    ),
    product_row(6, "Gap", "Pome", embedding=make_vector(1.0, None)),
    product_row(HUGE_ID, 'Big <Pear> & "Co" _x0041_ ', "Pome"),
]

_CUSTOMERS = [
    customer_row(1, city="Port Vale"),
    customer_row(2, "wholesale", "Central", "newPORT"),
    customer_row(3, "Ecommerce", "North"),
    customer_row(4, "Wet Market ", "South"),
    customer_row(HUGE_ID, "Ecommerce", "Central", "Pôrt"),
]

_HEADERS = [
    order_header_row(1),
    order_header_row(2, 2, "2025-03-31", status="cancelled"),
    order_header_row(3, 3, "2024-12-30", source="accounting_import"),
    order_header_row(4, 1, "2023-12-31"),
    order_header_row(5, 77, source="chat"),
    order_header_row(6, 1, "2025-12-31"),
    order_header_row(7, 3, "2025-10-14"),
    order_header_row(100, 3, "2024-01-01"),
    order_header_row(-8, 2, "2024-02-29"),
    order_header_row(HUGE_ID, HUGE_ID, "2025-10-15"),
]

_LINES = [
    order_line_row(1),
    order_line_row(2),
    order_line_row(3, 1, 2, -5),
    order_line_row(4, 2, 3, 7, "0.00"),
    order_line_row(5, 3, 2, 0),
    order_line_row(6, 4),
    order_line_row(7, 5),
    order_line_row(8, 404),
    order_line_row(9, 1, 404),
    order_line_row(10, 7, 1, 1, "20.00", "19.99"),
    order_line_row(11, 100, 3),
    order_line_row(12, 101),
    order_line_row(13, -8, 1, -1, "20.00", "20.01"),
    order_line_row(HUGE_ID, HUGE_ID, HUGE_ID, 2**31 - 1, "9999999999.99", "0.01"),
]

_DELIVERIES = [
    delivery_row(1, late=2 * HOUR),
    delivery_row(2, late=2 * HOUR + dt.timedelta(microseconds=1), temp_excursion=True),
    delivery_row(3, 2, dt.timedelta(seconds=-18), route="all"),
    delivery_row(4, 2, dt.timedelta(seconds=17), route="all", temp_excursion=True),
    delivery_row(
        5,
        3,
        None,
        temp_excursion=True,
        route="CIRCUIT é",
        dispatched_at=instant("2025-01-01 00:00"),
    ),
    delivery_row(6, 4, 90 * HOUR, dispatched_at=instant("2023-12-31 00:00")),
    delivery_row(7, 5, dispatched_at=None),
    delivery_row(8, 404, dispatched_at=instant("1969-12-31 23:59:59.999999")),
    delivery_row(9, 7, planned_eta=None, delivered_at=instant("2025-11-02 04:00")),
    delivery_row(
        HUGE_ID, HUGE_ID, -HOUR, dispatched_at=instant("2025-10-16 23:59:59.999999")
    ),
]

_STORAGE_COSTS = [
    stored(1, "2023-12-31"),
    stored(2, "2024-01-01"),
    stored(3, "2024-01-02"),
    stored(4, "2024-01-02", pallets="0.25", rate="0.02"),
    stored(5, "2024-01-03"),
    stored(6, "2024-01-04", pallets="0.00"),
    stored(7, "2024-01-05"),
    stored(8, "2024-01-06"),
    stored(9, "2024-02-29", 2),
    stored(10, "2024-02-29", 2, "-12.00", "1.00"),
    stored(11, "2025-12-31", 5, "99999999.99", "9999999999.99"),
    stored(12, "2025-06-01", 404),
]

_EXPORT = [
    export_row("b", 4),
    export_row(
        "b", 5, customer_id=None, order_date="15/03/2024", product="orange - BLOOD "
    ),
    export_row("b", 6, qty_cartons=None, customer_id=2),
    export_row(
        "b",
        9,
        101,
        order_date="MARCH 5, 2024",
        qty_cartons=" -1.9e1 ",
        unit_price="(1.250,00)",
    ),
    export_row(
        "b",
        10,
        102,
        order_date="31/02/2024",
        product=' say "hi",\r\n\\ \n',
        qty_cartons="",
    ),
    export_row(
        "b",
        11,
        None,
        order_date=None,
        product=None,
        qty_cartons="9999999999999",
        unit_cost=None,
    ),
    export_row(
        "b", 12, 103, order_date="2024-03-15\n", product="--", unit_price="1.2.3"
    ),
    export_row(
        "b", 13, HUGE_ID, customer_id=HUGE_ID, product="a a ros", unit_price="0.005"
    ),
    export_row("é resent", 4, customer_id=None, qty_cartons="11"),
    export_row("é resent", 5, customer_id=2, qty_cartons="11"),
    export_row("é resent", 6, 101, product="", order_date="10/10/1582"),
    export_row("é resent, two dates", 4),
    export_row("é resent, two dates", 5, order_date="2024-03-16"),
    export_row("Two customers", 4, 104, customer_id=0),
    export_row("Two customers", 5, 104),
    export_row("unknown customer", 4, 105, customer_id=77),
    export_row("unknown customer", 5, 106, customer_id=None),
    export_row("no order", 4, None),
    export_row("no money", 4, 107, unit_price="99999999999.00"),
    export_row("too late", 2**31 - 1, 108, order_date="2034-03-15"),
    export_row("nothing clean", 4, 109, order_date="Mar 15, 2024"),
]

_TOTAL_MARGIN_SQL = "SELECT sum(margin) AS total FROM v_sales_margin"


def _narration_fields(text: str) -> dict:
    return {
        "narration_statuses": [429, 200],
        "narration_reply": json.dumps({"answer": text}),
    }


_RUNS = [
    *[
        run(
            1,
            _TOTAL_MARGIN_SQL,
            eval_case="total_margin",
            expected=1.79,
            shown_columns=["total"],
            shown_rows=[["1.80"]],
        )
    ]
    * 2,
    run(
        2,
        f"\u00a0{_TOTAL_MARGIN_SQL};;\u2003",
        eval_case="total_margin",
        expected=12.0,
        shown_rows=[[" +1.2e1 "]],
    ),
    run(
        3,
        "SELECT 1; ;",
        sql_statuses=[503] * 4 + [200],
        eval_case="other",
        expected=math.nan,
        shown_rows=[["1"]],
    ),
    run(
        4,
        "SELECT 1",
        sql_statuses=[503] * 5 + [200],
        eval_case="other",
        expected=1.0,
        shown_rows=[],
    ),
    run(
        5,
        "SELECT 1",
        sql_statuses=[429, 200],
        backend="local",
        model="small",
        asked_at="2025-02-01 00:00",
    ),
    run(6, "SELECT 'Drop'", sql_statuses=[400, 200]),
    run(7, "SELECT last_update_day, édrop, drop2 FROM nowhere", sql_statuses=None),
    run(8, "WITH a AS (SELECT 1) SELECT * FROM a", sql_statuses=[None, 200]),
    run(9, ""),
    run(10, sql_reply=""),
    run(11, sql_reply='{"sql": 7}', sql_statuses=[]),
    run(12, sql_reply='{"sql": "SELECT 1"} thanks'),
    run(
        13,
        shown_columns=[None, "b"],
        shown_rows=[["1200.5", None], None, []],
        **_narration_fields("1,200.5 of 3, or 3."),
    ),
    run(14, shown_columns=["a"], shown_rows=[], **_narration_fields("Nothing.")),
    run(
        15,
        shown_columns=[],
        shown_rows=[["-12.5"]],
        backend="local",
        **_narration_fields("It is -12.5"),
    ),
    run(
        HUGE_ID,
        shown_columns=["a"],
        shown_rows=[["x"]],
        narration_statuses=[200],
        narration_reply="[]",
    ),
]

_AUDIT_RECORDS = [
    audit_record(
        1, "2025-03-08 15:59:59.999999", generated_sql="🚚" * 81 + "\n", row_count=3
    ),
    audit_record(2, "2025-03-08 16:00", error=""),
    audit_record(3, "2025-03-08 16:30", error="b"),
    audit_record(4, "2025-03-08 17:00:00.000001", error="a"),
    audit_record(5, model="large", error="z"),
    audit_record(6, model="large", error="z"),
    audit_record(7, model="large", error="a"),
    audit_record(
        8,
        "2025-11-02 04:00",
        model="large",
        details='{"columns":["a","a",1,null,["b"]] ,"kind":"sql"}',
    ),
    audit_record(
        9, "2025-11-02 05:00", details='{"kind": "sql", "columns": ["a", "é"]}'
    ),
    audit_record(10, model="large", details='{"kind": "sql", "columns": "[\\"a\\"]"}'),
    audit_record(11, model="large", details='{"kind": "SQL", "columns": ["a"]}'),
    audit_record(
        HUGE_ID,
        "2024-01-01 00:00",
        model="small",
        details='{"kind": "sql", "columns": ["a"',
    ),
]

EDGE_CASE_TABLES = {
    "suppliers": _SUPPLIERS,
    "products": _PRODUCTS,
    "customers": _CUSTOMERS,
    "order_headers": _HEADERS,
    "order_lines": _LINES,
    "deliveries": _DELIVERIES,
    "storage_costs": _STORAGE_COSTS,
    "accounting_export": _EXPORT,
    "product_searches": [
        {
            "search_id": 1,
            "query_text": "bitter orange",
            "embedding": make_vector(1.0, 1.0),
        },
        {"search_id": 2, "query_text": " ", "embedding": make_vector()},
        {"search_id": 3, "query_text": "pear"},
    ],
    "question_runs": _RUNS,
    "query_audit": _AUDIT_RECORDS,
}

"""Tests for reading and writing Excel workbooks. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratewise.jobs import exports, imports
from cratewise.operators import orders, sampling
from cratewise.plans.definitions import build_sql
from cratewise.schemas import EXPORT_COLUMNS
from cratewise.sources import xlsx
from cratewise.sources.files import resolve_arrow_path
from cratewise.sources.warehouse import open_tables
from cratewise.sources.workbooks import read_workbooks
from tests.comparison import assert_same_rows, query_duckdb, row_counts
from tests.rows import (
    customer_row,
    make_df,
    order_header_row,
    order_line_row,
    product_row,
    collect_records,
)
from tests.sessions import configured

SAMPLE_LINE = ("2024-03-15", 1, "Fruit 1", 10, "RM 5", 4, 100)


def make_workbook(*rows, titles=EXPORT_COLUMNS, name="Orders") -> bytes:
    return xlsx.write_sheet(name, [["Banner"], [], titles, *rows])


def replace_workbook_parts(workbook: bytes, parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for path, content in (
            {name: source.read(name) for name in source.namelist()} | parts
        ).items():
            target.writestr(path, content)
    return buffer.getvalue()


def make_raw_xml_workbook() -> bytes:
    header_cells = "".join(
        f'<c t="inlineStr"><is><t>{column}</t></is></c>' for column in EXPORT_COLUMNS
    )
    return replace_workbook_parts(
        make_workbook(),
        {
            "xl/workbook.xml": '<workbook xmlns="m" xmlns:r="r"><sheets><sheet name="orders" r:id="a"/>'
            '<sheet name="Orders" r:id="b"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": '<Relationships xmlns="p">'
            '<Relationship Id="a" Type="t/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Type="t/worksheet" Target="/xl/second.xml"/>'
            '<Relationship Id="c" Type="t/sharedStrings" Target="texts.xml"/></Relationships>',
            "xl/texts.xml": '<sst xmlns="m"><si><t/></si><si><r><rPr><b/></rPr><t> Red\n</t></r><r><t>Plum </t></r>'
            "<rPh><t>hint</t></rPh></si></sst>",
            "xl/second.xml": f'<worksheet xmlns="m"><sheetData><row r="3">{header_cells}</row>'
            '<row><c r="A4" t="s"><v>0</v></c><c r="C4" t="s"><v>1</v></c><c><f>1+1</f><v>2.50</v></c></row>'
            '<row r="7"><c r="A7"/><c r="AA7"><v>1</v></c></row>'
            '<row r="9"><c r="G9"><v>1E3</v></c></row></sheetData></worksheet>',
        },
    )


@pytest.fixture
def inbox(tmp_path) -> Path:
    valid_workbook = make_workbook(SAMPLE_LINE, SAMPLE_LINE)
    sheet_xml = (
        zipfile.ZipFile(io.BytesIO(valid_workbook))
        .read("xl/worksheets/sheet1.xml")
        .decode()
    )
    files = {
        "_é 100%: a.XLSX": valid_workbook,
        "reversed.xlsx": make_workbook(
            ("x", *SAMPLE_LINE[::-1], 999),
            titles=("note", *EXPORT_COLUMNS[::-1], "order_id"),
        ),
        "by hand.xlsx": make_raw_xml_workbook(),
        "header only.xlsx": make_workbook(),
        "empty.xlsx": b"",
        "cut.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "cut sheet.xlsx": replace_workbook_parts(
            valid_workbook, {"xl/worksheets/sheet1.xml": sheet_xml[:-20]}
        ),
        "other sheet.xlsx": make_workbook(SAMPLE_LINE, name="orders"),
        "six columns.xlsx": make_workbook(SAMPLE_LINE, titles=EXPORT_COLUMNS[1:]),
        "no banner.xlsx": xlsx.write_sheet("Orders", [EXPORT_COLUMNS, SAMPLE_LINE]),
        "notes.txt": b"not a workbook",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_read_workbooks_returns_rows_or_error_per_file(spark, inbox):
    cells = tuple(map(str, SAMPLE_LINE))
    nulls = (None,) * 8
    assert row_counts(read_workbooks(spark, str(inbox))) == dict.fromkeys(
        [
            ("_é 100%: a.XLSX", 4, *cells, None),
            ("_é 100%: a.XLSX", 5, *cells, None),
            ("reversed.xlsx", 4, *cells, None),
            (
                "by hand.xlsx",
                4,
                None,
                None,
                " Red\nPlum ",
                "2.50",
                None,
                None,
                None,
                None,
            ),
            ("by hand.xlsx", 9, None, None, None, None, None, None, "1E3", None),
            ("empty.xlsx", *nulls, "unreadable"),
            ("cut.xlsx", *nulls, "unreadable"),
            ("cut sheet.xlsx", *nulls, "unreadable"),
            ("other sheet.xlsx", *nulls, "no_sheet"),
            ("six columns.xlsx", *nulls, "missing_column"),
            ("no banner.xlsx", *nulls, "missing_column"),
        ],
        1,
    )


def test_import_reports_invalid_workbooks_and_loads_valid_ones(
    inbox, folder_of, warehouse_from
):
    warehouse = warehouse_from(
        folder_of(products=[product_row(1)], customers=[customer_row(1)])
    )
    published = imports.import_workbooks(warehouse, str(inbox))
    assert list(
        row_counts(published["order_lines"].select("source_file", "order_id"))
    ) == [("reversed.xlsx", 100)]
    assert published[imports.FAULTY_WORKBOOKS_TABLE].count() == 6
    assert imports.read_rejects(published).count() == 2


def test_import_reads_subfolders_and_rejects_empty_inbox(
    inbox, folder_of, warehouse_from, tmp_path_factory
):
    warehouse = warehouse_from(
        folder_of(products=[product_row(1)], customers=[customer_row(1)])
    )
    (year_dir := tmp_path_factory.mktemp("nested") / "2024").mkdir()
    with pytest.raises(FileNotFoundError, match="no readable workbook"):
        imports.import_workbooks(warehouse, str(year_dir.parent))
    assert warehouse.current_version() == 1
    (year_dir / "a.xlsx").write_bytes((inbox / "reversed.xlsx").read_bytes())
    assert (
        imports.import_workbooks(warehouse, str(year_dir.parent))["order_lines"]
        .first()
        .source_file
        == "2024/a.xlsx"
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.text(min_size=1)
        | st.from_regex(r"(_x[0-9A-F]{4}_?|[\r\n ])+", fullmatch=True),
        max_size=26,
    )
)
def test_sheet_round_trip_preserves_arbitrary_text(texts):
    assert list(xlsx.read_sheet(xlsx.write_sheet("A & B", [texts]), "A & B")) == [
        (1, dict(enumerate(texts, 1)))
    ]


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
def test_workbook_export_is_lossless_and_idempotent(request, warehouse_from, tables):
    folder = request.getfixturevalue(tables)
    warehouse = warehouse_from(folder)
    runs = [exports.export_workbooks(warehouse, target_lines=40) for _ in range(2)]
    expected = query_duckdb(folder, build_sql("flat_order_lines")).drop_columns(
        "order_line_id"
    )
    assert_same_rows(exports.read_exported_lines(runs[1]).drop("workbook"), expected)
    first_dir, second_dir = (
        Path(resolve_arrow_path(run.folder(exports.WORKBOOKS))[1]) for run in runs
    )
    assert {f.name: f.read_bytes() for f in first_dir.iterdir()} == {
        f.name: f.read_bytes() for f in second_dir.iterdir()
    }


def test_only_orders_exceeding_workbook_capacity_are_split(spark, folder_of):
    line_counts = {1: 45, 2: 20, 3: 11, 4: 21} | {
        order_id: order_id % 10 + 1 for order_id in range(5, 60)
    }
    line_order_ids = [
        order_id for order_id, count in line_counts.items() for _ in range(count)
    ]
    folder = folder_of(
        products=[product_row(1)],
        order_headers=[
            order_header_row(order_id, day=f"2024-0{order_id % 2 + 1}-15")
            for order_id in line_counts
        ],
        order_lines=[
            order_line_row(line_id, order_id)
            for line_id, order_id in enumerate(line_order_ids)
        ],
    )
    workbooks = defaultdict(list)
    for row in collect_records(
        orders.assign_workbooks(
            orders.flatten(open_tables(spark, folder)), capacity=20, target=10
        )
    ):
        workbooks[row["workbook"]].append(row["order_id"])

    assert (
        sorted(order_id for workbook in workbooks.values() for order_id in workbook)
        == line_order_ids
    )
    assert all(
        len(workbook) <= 20 and len({order_id % 2 for order_id in workbook}) == 1
        for workbook in workbooks.values()
    )
    assert {
        order_id
        for order_id in line_counts
        if sum(order_id in workbook for workbook in workbooks.values()) > 1
    } == {1, 4}


@pytest.mark.parametrize("step", [1, 2**50], ids=["dense", "scattered"])
def test_assign_workbooks_does_not_shuffle_lines(spark, monkeypatch, step):
    lookup_row_counts = []
    original_as_lookup = orders.as_lookup

    def spy_as_lookup(ranges_df):
        lookup_row_counts.append(ranges_df.count())
        return original_as_lookup(ranges_df)

    monkeypatch.setattr(orders, "as_lookup", spy_as_lookup)
    lines_df = spark.range(6000).selectExpr(
        f"id % 3000 * {step} AS order_id", "make_date(2024, id % 2 + 1, 9) order_date"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assigned_df = orders.assign_workbooks(lines_df, capacity=2000, target=1000)
        assert (
            "hashpartitioning"
            not in assigned_df._jdf.queryExecution().executedPlan().toString()
        )
    assert list(row_counts(assigned_df.select("workbook")).values()) == [1000] * 6
    assert sum(lookup_row_counts) < 40


EDGE_CASE_ORDERS = [
    *[(7, None)] * 2,
    (None, "2024-01-05"),
    *[(-(2**62), "2024-01-05")] * 2,
    *[(2, "2024-01-31")] * 4,
    (3, "2024-01-01"),
    (3, "2024-01-02"),
    (1, "2024-02-01"),
    (2**62, "2024-02-01"),
]
EXPECTED_WORKBOOK_COUNTS = {
    ("orders_null_000000.xlsx", 7): 2,
    ("orders_2024-01_000001.xlsx", -(2**62)): 2,
    ("orders_2024-01_order_2.xlsx", 2): 4,
    ("orders_2024-01_000003.xlsx", 3): 2,
    ("orders_2024-02_000003.xlsx", 1): 1,
    ("orders_2024-02_000004.xlsx", 2**62): 1,
}


@pytest.mark.parametrize("threshold", ["1", "-1"], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    ("dated", "expected"),
    [
        (EDGE_CASE_ORDERS, EXPECTED_WORKBOOK_COUNTS),
        (
            [(1, "2024-01-05"), (1, "2024-02-05")],
            {(f"orders_2024-0{n}_000000.xlsx", 1): 2 for n in (1, 2)},
        ),
        ([], {}),
    ],
    ids=["odd", "one id in two months", "empty"],
)
def test_assign_workbooks_handles_null_dates_and_duplicate_or_sparse_ids(
    spark, dated, expected, threshold
):
    lines_df = make_df(
        spark,
        "order_headers",
        [order_header_row(order_id, day=day) for order_id, day in dated],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assigned_df = orders.assign_workbooks(lines_df, capacity=6, target=3)
        assert row_counts(assigned_df.select("workbook", "order_id")) == Counter(
            expected
        )


def test_import_recovers_original_lines_despite_format_defects(
    folder_of, warehouse_from
):
    folder = folder_of(
        products=[product_row(1, "Pink Pomelo 4kg"), product_row(2, "Fig")],
        customers=[customer_row(1), customer_row(2**60)],
        order_headers=[
            order_header_row(
                n, 2**60 if n % 2 else 1, f"2025-{n % 12 + 1:02}-{n + 1:02}"
            )
            for n in range(25)
        ],
        order_lines=[
            order_line_row(n, n % 25, n % 2 + 1, n - 9, f"{(n - 5) * 37}.05")
            for n in range(120)
        ],
    )
    warehouse = warehouse_from(folder)
    exported = exports.export_workbooks(warehouse, render=sampling.with_format_defects)
    reimported = imports.import_workbooks(warehouse, exported.folder(exports.WORKBOOKS))
    assert_same_rows(
        *(
            orders.flatten(tables).drop("order_line_id")
            for tables in (reimported, exported)
        )
    )

"""Copies of the input tables with edge-case rows appended. All added rows, including malformed text, are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast import telecom
from holdfast.sources.tables import SCHEMAS, table_path

FIRST_ID = 1_000_000
BASE_PLAN = {
    **telecom.INPUT_DEFAULTS,
    "tenure_months": 3,
    "monthly_charges": 80.5,
    "internet_service": "Fiber optic",
}
BASE_CUSTOMER = {
    **BASE_PLAN,
    "gender": "Male",
    "city": "Crowdville",
    "total_charges": "241.5",
    "churn_value": 0,
}


def _make_subscribers() -> list[dict]:
    total_charges = [
        " 1.5 ",
        "1e3",
        ".5",
        "5.",
        "+7",
        "-0",
        "1e999",
        "1d",
        "0x10",
        "１２",
        "1\n",
        "\t1",
        "Infinity",
        "",
        " ",
    ]
    contracts = [
        None,
        "",
        "one year",
        "One year ",
        "it's ${env:HOME} \\ `x`",
        "😀",
        "\uffff",
    ]
    overrides = [
        *({"total_charges": text} for text in total_charges),
        *(
            {"monthly_charges": charges}
            for charges in (nan, inf, -inf, None, -0.0, 0.0, 35.0, 70.0, 120.0, 120.01)
        ),
        *(
            {"tenure_months": months}
            for months in (None, -1, 0, 12, 13, 24, 48, 72, 73)
        ),
        *({"churn_value": label} for label in (None, -1, 2, 2**40)),
        *({"contract": level} for level in contracts),
        {
            "churn_score": inf,
            "cltv": nan,
            "churn_label": "maybe",
            "churn_reason": 'a "b",\r\nc\\' * 500,
        },
        {"city": None},
        {"city": "crowdville", "customer_id": "MOVED"},
        {"city": "Elsewhere", "customer_id": "MOVED"},
        {"customer_id": "LEFT"},
        {"customer_id": "LEFT", "churn_value": 1},
        # Hot key: a third of all rows share the same customer, city and feature values.
        *(
            {"customer_id": "HOT", "churn_value": int(index % 3 == 0)}
            for index in range(780)
        ),
    ]
    rows = [
        {**BASE_CUSTOMER, "customer_id": f"ODD-{index}", **override}
        for index, override in enumerate(overrides)
    ]
    rows += [{}, {"churn_reason": "only a reason", "latitude": nan}]
    return [{**row, "row_id": FIRST_ID + 7 * index} for index, row in enumerate(rows)]


# Each upload's header and lines.
_UPLOADS = [
    (
        "CustomerID,Tenure Months,Monthly Charges,Contract",
        ["HOT,3,80.5,Month-to-month"] * 400,
    ),
    (
        'tenure,"Contract",monthly_charges,Contract,Notes',
        [
            '5,"One year",20.5,Two year,"said ""hi"", left"',
            '" 5 ",NA,"1e1"',
            '5,"",20,,' + '"' + 'long ""note"", ' * 5000 + '"',
            '5,"One\nyear",20',
            "5,One year,20\n",
            "5",
            ",,,,",
            ",,,,,",
            "five,One year,$20",
            '5,One "year",20',
            '5,"One year" ,20',
            '5,"One year,20',
            " ",
            "",
            None,
        ],
    ),
    ("Tenure Months,tenure,contract", ["1,70,Two year", ",70,Two year"]),
    ("Unrelated", ["anything"]),
    ('"Tenure Months,Monthly Charges', ["1,2"]),
    ("", ["1,2"]),
    (None, ["1,2", ""]),
    ("CustomerID", []),
]


def _make_upload_files() -> list[dict]:
    return [
        {
            "upload_id": FIRST_ID + index,
            "uploaded_at": datetime(2025, 3, 1, tzinfo=UTC),
            "header_text": header,
        }
        for index, (header, _) in enumerate(_UPLOADS)
    ]


def _make_upload_lines() -> list[dict]:
    lines = [
        (FIRST_ID + index, line)
        for index, (_, lines) in enumerate(_UPLOADS)
        for line in lines
    ]
    lines.append((FIRST_ID - 1, "a line of an unknown upload"))
    return [
        {"line_id": FIRST_ID + index, "upload_id": upload_id, "line_text": line}
        for index, (upload_id, line) in enumerate(lines)
    ]


def _make_form_requests() -> list[dict]:
    overrides = [
        {"requested_at": datetime(2025, 3, 1, 23, 59, 59, 999_999, tzinfo=UTC)},
        {
            "requested_at": datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
            "monthly_charges": nan,
        },
        {"tenure_months": None},
        {"monthly_charges": inf},
        {"customer_id": None},
        {"internet_service": "No", "tech_support": "Yes", "online_backup": None},
        {
            "internet_service": None,
            "phone_service": "No",
            "multiple_lines": "No phone service",
        },
        *({"tenure_months": index % 70} for index in range(250)),
    ]
    base_request = {
        **BASE_PLAN,
        "customer_id": "HOT",
        "requested_at": datetime(2025, 3, 2, tzinfo=UTC),
    }
    requests = [
        {**base_request, "request_id": FIRST_ID + index, **override}
        for index, override in enumerate(overrides)
    ]
    return requests + requests[:20]


def write_edge_case_tables(source_dir: str, target_dir) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    edge_case_rows = {
        "subscribers": _make_subscribers(),
        "upload_files": _make_upload_files(),
        "upload_lines": _make_upload_lines(),
        "form_requests": _make_form_requests(),
        "score_log": _make_score_log(),
    }
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), table_path(target_dir, name)
        )


def _make_score_log() -> list[dict]:
    grid_aligned_pairs = [(step % 3 == 0, step / 200) for step in range(201)]
    cases = {
        ("on_the_grid", "cv"): grid_aligned_pairs,
        ("on_the_grid", "test"): grid_aligned_pairs,
        ("all_tied", "cv"): [(index % 4 == 0, 0.5) for index in range(600)],
        ("no_churners", "cv"): [(0, 0.1), (0, 0.9), (0, -0.0), (0, 0.0)],
        ("no_churners", "test"): [(0, 0.16)],
        ("only_churners", "cv"): [(1, 0.05), (1, 0.1)],
        ("only_tested", "test"): [(1, 1.0), (0, 0.0)],
        ("unusable", "cv"): [
            (1, nan),
            (1, inf),
            (0, -0.1),
            (1, 1.1),
            (2, 0.5),
            (1, None),
        ],
    }
    rows = [
        {
            "model_name": model,
            "split_name": split,
            "actual_churn": int(label),
            "logged_score": score,
        }
        for (model, split), pairs in cases.items()
        for label, score in pairs
    ]
    for index, row in enumerate(rows):
        row.update(
            case_id=FIRST_ID + index,
            fold_no=index % 5 if row["split_name"] == "cv" and index % 50 else None,
        )
    return rows + rows[:30]

"""Small edge-case input tables with many nulls, NaNs, ties, duplicates, misspellings and malformed files.

All values, including the corrupted text, are synthetic test data.
"""

import datetime as dt
import itertools
import random
from decimal import Decimal

from channelscope.config import AGE_GROUPS, DEFAULT_RULES
from channelscope.sources.schemas import CSV_DATASETS, FEATURES
from tests.support import write_table

NAN = float("nan")
# Ranges of consecutive weeks separated by gaps, spanning a year boundary and the first publication.
WEEKS = [
    dt.date(2023, 12, 11) + dt.timedelta(weeks=week)
    for week in (-49, 0, 1, 2, 3, 4, 6, 14, 15, 16, 17)
]
CITIES = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, -3, None]
TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "crlf\r\nend\r",
    "back\\slash\\",
    "Zoë 😀",
    "${x} '",
    '"',
]
FLAVORS = [
    "Mango",
    "mango",
    "Mango ",
    "Açaí",
    "Ac\N{COMBINING CEDILLA}aí",
    "",
    "😀",
    "￮",
    "it's ${x}\\",
    None,
]
LABEL_VALUES = [*DEFAULT_RULES.labels, "3", "", None]
NULL_MARKER_CASES = ["", "NA", "#N/A N/A", "null", " NA"]
INVALID_NUMBERS = [
    "12 pcs",
    "1,250.00",
    "7d",
    "Infinity",
    "1e999",
    "0x1F",
    "1_000",
    "5\n",
    "\t5",
    "é",
    'a"b',
]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "+8",
    "-0",
    "007",
    "1.",
    ".5",
    "1e2",
    "2.675",
    "-0.005",
    "1e-400",
    "0e50",
]
BOUNDARY_NUMBERS = [
    "9999999999999999.995",
    "9223372036854775807",
    "9223372036854775808",
]
INVALID_DATES = ["2023-02-30", "2023-4-7", " 2023-12-11", "0000-01-01"]
EDGE_CASE_FIELDS = [
    *NULL_MARKER_CASES,
    *INVALID_NUMBERS,
    *EDGE_CASE_NUMBERS,
    *BOUNDARY_NUMBERS,
    *INVALID_DATES,
]

EMPTY_FILES = [b"", b"\n\r\n\n", b"\xef\xbb\xbf"]
MALFORMED_FILES = [
    b'a,b\n"open,1\n2,3\n',
    b"a,b\n1,2,3\n",
    b'"a,b\n',
    b'a\n"x""',
    b"a,b\n1,2,",
]
IRREGULAR_FILES = [
    b"a,b",
    b'a,a,\n"1"x,2\r3\n""\n \n,\n',
    b"\xef\xbb\xbfcaf\xe9\n1\r",
    b'"a\r\nb",c\r\n\r\n"x\n\n,y",q"r\r\n',
    b"a\n\xed\xa0\x80\n",
]
EDGE_CASE_FILES = [*EMPTY_FILES, *MALFORMED_FILES, *IRREGULAR_FILES]


def _make_arrival_time(choice):
    day = choice([*WEEKS, dt.date(2024, 4, 1), dt.date(2024, 7, 2)])
    return dt.datetime.combine(day, dt.time()) + choice(
        [dt.timedelta(), dt.timedelta(days=1), dt.timedelta(seconds=-1)]
    )


def _make_sales_row(choice):
    valid_dates = [
        str(week + dt.timedelta(days=day)) for week in WEEKS for day in (0, 3, 6)
    ]
    invalid_dates = [
        None,
        "",
        "2023-01-01",
        "2023-02-30",
        "2023-4-7",
        "2023-12-11\n",
        "2023-12-11 10:00",
        "0000-01-01",
    ]
    return {
        "sale_date": choice(valid_dates + invalid_dates),
        "city_id": choice([*CITIES, 77]),
        "sku_id": choice([1, 2, 3, 4, 5, None]),
        "channel": choice(
            [
                *DEFAULT_RULES.retail_names * 2,
                "HORECA",
                "HoReCa ",
                "",
                "Q-commerce",
                None,
            ]
        ),
        "sales_amount": choice(
            [
                None,
                *map(
                    Decimal, ("0", "10", "10", "-10", "0.01", "33.33", "71.19", "250.5")
                ),
            ]
        ),
        "units_sold": choice([None, 0, 1, 1, -1, 7]),
        "received_at": _make_arrival_time(choice),
    }


def _make_city_rows(choice):
    incomes = [
        "100",
        " 200 ",
        "3e2",
        "400.",
        "+500",
        "600",
        "700",
        "800",
        "900",
        "1,000",
        "9d",
        "NaN",
        "1e999",
        None,
    ]
    return [
        {
            "city_id": city_id,
            "city_name": choice(TEXTS),
            "city_tier": choice(["Tier 1", "Tier 2", "tier 1", "", None]),
            "population_density": choice([1.5, NAN, None]),
            "per_capita_income": income,
        }
        for city_id, income in zip(
            [1, 1, 2, 2, 3, 4, 5, 50, None, 6, 7, 8, -3, None], incomes, strict=True
        )
    ]


def _make_consumer_row(choice):
    city_id = choice([*CITIES, 60])
    return {
        "customer_id": None if city_id == 6 else choice([1, 2, 3, 4, 5, 6, 7, None]),
        "city_id": city_id,
        "preferred_channel": choice(
            [*DEFAULT_RULES.consumer_names, "E Commerce", None]
        ),
        "purchase_frequency": choice([None, 0, 1, 2, 5, 13]),
        "price_sensitivity": choice(["High", "high", "Low", None]),
        "income_level": choice(
            [None, NAN]
            if city_id == 5
            else [None, NAN, 0.0, -0.0, -5.5, 100.0, 100.01, 250.0, 1e300]
        ),
        "age_group": (
            None if city_id == 7 else choice([*AGE_GROUPS.values(), "18 - 25", None])
        ),
        "preferred_flavor": None if city_id == 8 else choice(FLAVORS),
        "received_at": _make_arrival_time(choice),
    }


def _make_competitor_report(choice):
    channel = choice(DEFAULT_RULES.channels)
    week = choice(
        [
            *WEEKS[1:],
            WEEKS[2] + dt.timedelta(days=2),
            WEEKS[3] + dt.timedelta(days=2),
            None,
        ]
    )
    return {
        "week_start": week,
        "channel": choice([*[channel.retail_name] * 6, "it's", None]),
        "brand": (
            "Other"
            if week == WEEKS[5]
            else choice([*channel.brands * 3, "minute maid", None])
        ),
        "mentions_count": choice([None, 0, 3, 3, 17, 40]),
        "share_of_voice": choice([None, NAN, 0.0, 2.3, 11.7, 35.9, 35.9]),
        "sentiment_score": choice([None, NAN, -1.0, -0.31, 0.0, 0.47, 0.9]),
        "feed_id": choice([1, None]),
        "received_at": _make_arrival_time(choice),
    }


def _make_market_factors_row(choice):
    return {
        "week_start": choice([*WEEKS, WEEKS[2] + dt.timedelta(days=1), None]),
        "city_id": choice(CITIES),
        "avg_temp_c": choice([None, NAN, 0.1, 0.1, -4.0, 31.5]),
        "rainfall_mm": choice([None, NAN, 0.1, 0.1, 0.1, 9.0]),
        "festival": choice([None, None, "", "Harvest"]),
        "bulletin": choice(TEXTS),
        "received_at": choice([_make_arrival_time(choice), dt.datetime(2024, 8, 1)]),
    }


def _make_feature_row(choice, row_id):
    week = choice(
        [
            dt.date(2021, 1, 4),
            dt.date(2021, 12, 27),
            dt.date(2022, 1, 1),
            dt.date(2022, 6, 27),
            dt.date(2022, 7, 1),
        ]
    )
    is_last_week = week.month == 7
    return {
        "row_id": row_id,
        "week_start": week,
        "city_id": choice(CITIES[:-1]),
        "city_tier": choice(
            ["Tier 1", "Tier 2", "tier 1", None, "Tier 9" if is_last_week else ""]
        ),
        **{
            name: choice([None, NAN, 0.0, -0.0, 0.25, 0.5, 0.5, 1.0, -3.0])
            for name in FEATURES
        },
        "median_income": None,
        "rainfall_mm": 2.0 if is_last_week else NAN,
        "optimal_channel": choice(
            [*DEFAULT_RULES.labels, None, "Vending" if is_last_week else None]
        ),
    }


def _make_tree(choice, signature, max_depth):
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append({"feature": None, "node_value": choice([-0.5, 0.0, 0.25, 0.5])})
        if remaining_depth and choice([True, True, False]):
            left_child = build_subtree(remaining_depth - 1)
            right_child = build_subtree(remaining_depth - 1)
            default_child = choice([left_child, right_child, None]) or build_subtree(0)
            split = {
                "feature": choice(signature),
                "threshold": choice([0.0, 0.25, 0.5]),
            }
            nodes[node_index].update(
                split,
                if_below=left_child,
                if_not_below=right_child,
                if_missing=default_child,
            )
        return node_index

    build_subtree(max_depth)
    return nodes


def _make_model_versions(choice):
    version_specs = [
        ("channel_picker", 9, 1),
        ("channel_picker", 2, 3),
        ("channel_picker", 4, 3),
        ("solo's", 1, 1),
    ]
    versions = []
    for version_id, (name, version_no, day) in enumerate(
        [*version_specs, ("twins", 1, 1)], start=1
    ):
        signature = list(FEATURES[version_id : version_id + 8])
        trees = [
            {
                "round_no": round_no,
                "class_label": label,
                "nodes": _make_tree(choice, signature[1:], 3),
            }
            for round_no in (2, 1, 3)
            for label in reversed(DEFAULT_RULES.labels[:4])
        ]
        lineage = {
            "created_at": dt.datetime(2023, 1, day),
            "run_id": choice([1, None]),
            "source_uri": f"saved/{version_id}",
        }
        versions.append(
            {
                "version_id": version_id,
                "model_name": name,
                "version_no": version_no,
                "signature": signature,
                "trees": trees,
            }
            | lineage
        )
    return [*versions, versions[-1] | {"version_id": 6, "version_no": 2}]


def _make_training_run(choice, run_id):
    metrics = [
        {
            "metric_name": choice(["f1_score", "f1_score_HoReCa", "accuracy", None]),
            "metric_value": choice([0.5, 0.9, NAN, None]),
        }
        for _ in range(choice([0, 2, 5]))
    ]
    params = [
        {
            "param_name": choice(["max_depth", "learning_rate"]),
            "param_value": choice(["6", " 0.10", None]),
        }
        for _ in range(choice([0, 3]))
    ]
    return {
        "run_id": run_id,
        "experiment_id": choice([1, 2, 2, 3, 99]),
        "run_status": choice(["FINISHED", "FAILED"]),
        "started_at": dt.datetime(2023, 1, 1),
        "artifact_uri": f"runs/{run_id}",
        "params": params,
        "metrics": metrics,
    }


def _make_logged_prediction(choice, case_id, version_id):
    return {
        "case_id": case_id,
        "version_id": version_id,
        "city_id": choice(CITIES),
        "scored_at": _make_arrival_time(choice),
        "predicted_label": choice(LABEL_VALUES[1:]),
        "actual_label": None if version_id == 6 else choice([*LABEL_VALUES[:3], None]),
    }


def _make_csv_bytes(choice, columns, rows):
    """Serialize rows as CSV bytes with random formatting and defects. ``columns`` maps header names to row keys."""
    header = choice(
        [
            list(columns),
            list(columns),
            list(reversed(columns)),
            [*columns, "Note"],
            list(columns)[:-1],
        ]
    )
    quote_all = choice([False, True])
    line_end = choice(["\n", "\r\n", "\n\n"])

    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set('",\r\n')
            else text
        )

    records = [
        [
            choice([row.get(columns.get(name))] * 7 + [choice(EDGE_CASE_FIELDS)])
            for name in header
        ]
        for row in rows
    ]
    lines = [header, *(record[: choice([None] * 9 + [2])] for record in records)]
    text = line_end.join(",".join(map(format_field, line)) for line in lines) + choice(
        ["", line_end]
    )
    return text.encode(choice(["utf-8", "utf-8-sig", "iso-8859-1"]), errors="replace")


def _make_uploads(choice, tables):
    layouts = {
        name: (layout.table, {v: k for k, v in layout.headers.items()})
        for name, layout in CSV_DATASETS.items()
    }
    layouts["scoring"] = (
        "feature_rows",
        {name: name for name in ("week_start", "city_id", *FEATURES)},
    )
    files = []
    for dataset, (table, columns) in layouts.items():
        parts = [tables[table][start::4][:60] for start in range(4)]
        contents = [
            *(_make_csv_bytes(choice, columns, rows) for rows in [*parts, []]),
            *EDGE_CASE_FILES,
        ]
        files += [(dataset, content) for content in [contents[0], *contents]]
    return [
        {
            "file_id": file_id,
            "file_path": f"{dataset}/file {file_id}.csv",
            "dataset": dataset,
            "received_at": _make_arrival_time(choice),
            "file_bytes": content,
        }
        for file_id, (dataset, content) in enumerate(files)
    ]


def split_into_blocks(contents_by_path, max_bytes):
    """Split files at random offsets into shuffled ``export_blocks`` rows with non-consecutive block numbers."""
    rng, blocks = random.Random(5), []
    for path, content in contents_by_path.items():
        start = 0
        while start <= len(content):
            end = start + rng.randint(0, max_bytes)
            blocks.append(
                {
                    "file_path": path,
                    "block_no": 3 * len(blocks),
                    "block_bytes": content[start:end],
                }
            )
            start = end
    return [
        block | {"block_id": block_id}
        for block_id, block in enumerate(rng.sample(blocks, len(blocks)))
    ]


def _make_deployments():
    history = [
        (7, "channel_picker", 9, 0),
        (3, "channel_picker", 2, 4),
        (2, "channel_picker", 4, 4),
    ]
    history += [
        (4, "channel_picker", 77, 8),
        (5, "solo's", 1, 2),
        (6, "solo's", 1, 7),
        (1, "unknown", 1, 0),
    ]
    return [
        {
            "deployment_id": deployment_id,
            "model_name": name,
            "version_no": version_no,
            "deployed_at": dt.datetime.combine(WEEKS[week_index], dt.time()),
        }
        for deployment_id, name, version_no, week_index in history
    ]


def write_edge_case_tables(data_dir, seed=1):
    choice = random.Random(seed).choice

    def with_duplicates(rows):
        return [*rows, *rows[::9]]

    update_times = [
        None,
        dt.datetime(2024, 1, 1),
        dt.datetime(2024, 1, 1),
        dt.datetime(2023, 1, 1),
    ]
    tables = {
        "retail_sales": with_duplicates([_make_sales_row(choice) for _ in range(700)]),
        "cities": with_duplicates(_make_city_rows(choice)),
        "consumer_behavior": with_duplicates(
            [_make_consumer_row(choice) for _ in range(300)]
        ),
        "competitor_signals": with_duplicates(
            [_make_competitor_report(choice) for _ in range(400)]
        ),
        "market_factors": with_duplicates(
            [_make_market_factors_row(choice) for _ in range(130)]
        ),
        "products": [
            {
                "sku_id": choice([1, 2, 3, 4, None]),
                "product_name": choice(TEXTS),
                "flavor": choice(FLAVORS),
            }
            for _ in range(8)
        ],
        "feature_rows": [
            _make_feature_row(choice, row_id) for row_id in range(-5, 240)
        ],
        "experiments": [
            {
                "experiment_id": experiment_id,
                "experiment_name": f"e{experiment_id}",
                "created_at": dt.datetime(2022, 1, 1),
                "last_updated_at": updated_at,
            }
            for experiment_id, updated_at in enumerate(update_times, start=1)
        ],
        "training_runs": [
            _make_training_run(choice, run_id) for run_id in range(1, 80)
        ],
        "model_versions": _make_model_versions(choice),
        "prediction_log": with_duplicates(
            [
                _make_logged_prediction(choice, *case)
                for case in itertools.product(range(40), [1, 2, 3, 5, 6, 42])
                if choice([0, 1, 1])
            ]
        ),
    }
    tables["landing_files"] = _make_uploads(choice, tables)
    scoring_files = {
        row["file_path"]: row["file_bytes"]
        for row in tables["landing_files"]
        if row["dataset"] == "scoring"
    }
    tables |= {
        "export_blocks": split_into_blocks(scoring_files, 200),
        "deployments": _make_deployments(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)

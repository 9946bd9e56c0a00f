"""Small synthetic test tables in which most values are edge cases."""

import math
import random
from datetime import datetime

from hemline.schema import CATEGORICALS
from tests.support import make_embedding_text

# Includes a no-break space, composed and decomposed forms of an accent, and two characters that
# sort differently by code point and by UTF-16 code unit.
LEVELS = [
    None,
    None,
    "",
    " ",
    "NA",
    "unknown",
    "missing",
    "Wool",
    "wool",
    "velvet",
    "a=b",
]
LEVELS += [
    "Wool\u00a0",
    "Cr\u00eape",
    "Cre\u0302pe",
    'say "hi"; bye',
    "\uff5e",
    "\U0001f457",
]

DATES = [
    None,
    "",
    "1/2/2023",
    "15/08/2023",
    "29/02/2024",
    "29/02/2023",
    "01/02/23",
    "2023-02-01",
]
DATES += [
    " 1/2/2023",
    "1/2/2023\n",
    "1/2/2023 10:00",
    "0/1/2023",
    "1/13/2023",
    "1/1/0000",
]

INVALID_EMBEDDINGS = [
    None,
    "",
    "1,2,3",
    make_embedding_text(0),
    make_embedding_text("nan"),
    make_embedding_text("1e999"),
    make_embedding_text("1f"),
]
INVALID_EMBEDDINGS += [
    make_embedding_text(""),
    make_embedding_text(1) + ",1",
    make_embedding_text("#ERR"),
]
EDGE_CASE_EMBEDDINGS = [
    f" [{make_embedding_text(1, 2)}] ",
    f"({make_embedding_text(' +1e0 ', '2.', '.5')})",
    make_embedding_text(-1, -2),
    make_embedding_text(2, 4),
]

IDS = [-5, 0, 2**40, *range(1, 45)]


def _make_product(rng: random.Random) -> dict:
    typical_embedding = make_embedding_text(*(rng.randint(-3, 9) for _ in range(4)))
    return {
        **{name: rng.choice(LEVELS) for name in CATEGORICALS if name != "toecap_type"},
        "id_season": rng.choice([None, -1, 41, 42, 43]),
        "color_name": rng.choice(
            [None, "NEGRO", "negro", " NEGRO", "AZUL", "AZUL MARINO", "ROSA"]
        ),
        "color_rgb": rng.choice(
            [None, "1,2,3", "rgb(10, 20, 30)", "1 ,2,3", "#010203", "999,1,2,3"]
        ),
        "image_embedding": rng.choice(
            [*INVALID_EMBEDDINGS, *EDGE_CASE_EMBEDDINGS * 2, *[typical_embedding] * 20]
        ),
        "phase_in": rng.choice(DATES + DATES[2:5] * 6),
        "phase_out": rng.choice(DATES + DATES[2:5] * 6),
        "life_cycle_length": rng.choice([None, -1, 0, 8, 8, 12]),
        "num_stores": rng.choice([None, -1, 0, 5, 40, 90, 2**31 - 1]),
        "num_sizes": rng.choice([None, 6, 6, 6, 6, 6, 6, 6, -1]),
        "extended_sizes": rng.choice([None, True, False, False]),
        "price": rng.choice(
            [None, math.nan, math.inf, -1.0, 0.0, -0.0, 9.95, 19.95, 249.5]
        ),
    }


def _make_weekly_rows(rng: random.Random) -> list[dict]:
    amounts = [None, math.nan, -math.inf, -2.0, 0.0, 0.25, 3.0, 7.5, 40.0]
    rows = []
    for product_id in [None, *IDS]:
        product = _make_product(rng)
        # Product 7 is a skewed key with about a third of all rows.
        for _ in range(60 if product_id == 7 else rng.randint(1, 4)):
            overrides = dict(rng.sample(sorted(_make_product(rng).items()), 2))
            week = {
                "year": rng.choice(
                    [None, 0, 10_000, 2023, 2023, 2024, 2024, 2025, 2025]
                ),
                "num_week_iso": rng.choice(
                    [None, -3, 0, 1, 1, 2, 52, 53, 99, 2**31 - 1]
                ),
                "weekly_demand": rng.choice(amounts),
                "weekly_sales": rng.choice(amounts),
                "production": rng.choice([None, 0, 10, 50]),
                "loaded_at": datetime(rng.randint(2023, 2025), 12, 31, 23, 30),
            }
            rows.append({"id": product_id, **product, **overrides, **week})
    rows.append({"id": 900, "weekly_demand": -1.0, "loaded_at": datetime(2024, 1, 1)})
    rows += rows[:5]
    row_ids = rng.sample(range(-50, 10**12), len(rows))
    return [{**row, "row_id": row_id} for row, row_id in zip(rows, row_ids)]


def _make_export_lines(decimal_separator: str) -> list[dict]:
    header = 'Price;"ID";category;extended_sizes;num_stores;weekly_demand;;other'
    price = f"19{decimal_separator}95"
    # Some lines are intentionally malformed.
    files = {
        "a.csv": [
            "\ufeff" + header,
            f"{price};1;Tops;TRUE;5;-2;;x",
            f"{price};1;Tops;TRUE;5;-2;;x",
            f'"{price}";"2";"a;""b""";false;NA;3;;',
            ';3;"NA";;"";;;',
            ';4; padded\t;;;;;Inseam 32"',
            ';5;"a"b""c;;007;;;',
            "; 6;Tops;;;;;",
            "",
            " ",
            header,
            "\ufeff" + header,
            "19.95;7;;;;;;",
            "19,95;8;;;;;;",
            "1.249,50;9;;;;;;",
            "1e3;10;;;;;;",
            ";+11;;;;;;",
            ";12;;yes;;;;",
            ";13;;;2147483648;;;",
            ";9223372036854775808;;;;;;",
            ";NA;Tops;;;;;",
            "x;;Tops;;;;;",
            ';14;"open;;;;;',
            ';15;;;;;;"open""',
            ";16;short",
            ";17;;;;;;;",
        ],
        "b.csv": ["category;id", "Bottoms;1", "Bottoms;-18"],
        "headless.csv": [None, "Bottoms;19", ""],
        "only header.csv": ["id"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def _make_plan_lines(rng: random.Random) -> list[dict]:
    file_names = [f"submission_2025120{day}_120000.csv" for day in range(1, 7)]
    file_names += [
        "submission_ensemble_20251101_000000.csv",
        "Submission_9.csv",
        "submission_9.csv.bak",
    ]
    rows = [
        {
            "file_name": name,
            "id": rng.choice([None, *range(100, 116)]),
            "production": rng.choice([None, -7, -1, 0, 10, 10, 25]),
        }
        for name in file_names
        for _ in range(18)
    ]
    return [*rows, {"file_name": "blank.csv"}]


def _make_forecast_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    outputs = [None, math.nan, math.inf, -3.0, 0.0, 0.25, 3.0, 7.5]
    past_rows = [
        {
            "model_name": model,
            "id": key,
            "fold": key % 5,
            "predicted": rng.choice(values),
        }
        for model, values in {
            "varied": outputs,
            "constant": [3.0],
            "useless": outputs[:3],
        }.items()
        for key in [*IDS, 900, 901]
    ]
    past_rows.append({"model_name": "single", "id": 900, "fold": 0, "predicted": 2.0})
    fold_rows = [
        {
            "model_name": model,
            "id": key,
            "fold": fold,
            "log_target": rng.choice([None, True, False]),
            "raw_output": rng.choice(outputs),
        }
        for model in ("plain", "a/b=c")
        for key in range(100, 110)
        for fold in range(rng.randint(1, 5))
    ]
    fold_rows.append(
        {
            "model_name": "wild",
            "id": 1,
            "fold": 0,
            "log_target": True,
            "raw_output": 50.0,
        }
    )
    return past_rows + past_rows[::7], fold_rows + fold_rows[::7]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    past_forecasts, fold_forecasts = _make_forecast_logs(rng)
    catalogue = [
        {"id": key, **_make_product(rng)} for key in [1, 2, 3, 4, *range(100, 113)]
    ]
    return {
        "weekly_panel": _make_weekly_rows(rng),
        "new_products": [
            *catalogue,
            {"id": 200},
            {"id": 201, "category": "Swim", "extra_2": ""},
        ],
        "panel_csv_lines": _make_export_lines(","),
        "catalogue_csv_lines": _make_export_lines("."),
        "plan_lines": _make_plan_lines(rng),
        "past_forecasts": past_forecasts,
        "fold_forecasts": fold_forecasts,
    }

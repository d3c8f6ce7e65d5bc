"""Helpers for building small source tables. All rows, including corrupted text, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 1, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_REQUEST_FIELDS = dict.fromkeys(
    ["beds", "baths", "sqft", "days_on_market", "status"], pa.string()
)
_HOME_FIELDS = {"price": pa.string(), **_REQUEST_FIELDS, "market_id": pa.int64()}
_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "mean_price": pa.float64(),
        "samples": pa.int32(),
        "impurity": pa.float64(),
    }
)
SCHEMAS = {
    "listings": {
        "listing_id": pa.int64(),
        **_HOME_FIELDS,
        "address": pa.string(),
        "remarks": pa.string(),
        "scraped_at": _TIMESTAMP_TYPE,
    },
    "listing_changes": {
        "change_id": pa.int64(),
        "listing_id": pa.int64(),
        "changed_at": _TIMESTAMP_TYPE,
        "is_delete": pa.bool_(),
        **_HOME_FIELDS,
    },
    "archived_listings": {
        "archive_id": pa.int64(),
        "price": pa.float64(),
        "beds": pa.int32(),
        "baths": pa.float64(),
        "sqft": pa.int32(),
        "days_on_market": pa.int32(),
        "status": pa.string(),
        "market_id": pa.int64(),
    },
    "price_requests": {
        "request_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **_REQUEST_FIELDS,
    },
    "form_posts": {
        "post_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "http_method": pa.string(),
        "body": pa.string(),
    },
    "logged_predictions": {
        "prediction_id": pa.int64(),
        "run_id": pa.int64(),
        "logged_at": _TIMESTAMP_TYPE,
        "phase": pa.string(),
        "candidate_no": pa.int32(),
        "fold": pa.int32(),
        "price": pa.float64(),
        "prediction": pa.float64(),
    },
    "forest_models": {
        "model_id": pa.int64(),
        "live_from": _TIMESTAMP_TYPE,
        "feature_names": pa.list_(pa.string()),
    },
    "forest_trees": {
        "tree_id": pa.int64(),
        "model_id": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
    },
    "market_requests": {
        "request_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **_REQUEST_FIELDS,
        "market_id": pa.int64(),
    },
    "market_trees": {
        "tree_id": pa.int64(),
        "market_id": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
    },
}

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "1e999",
    "2f",
    "0x10",
    "1,850",
    "３",
    "\xa03",
    "Listed",
]
STATUSES = ["ACTIVE"] * 6 + [
    None,
    "",
    "ACTIVE ",
    "active",
    "SOLD",
    "Ａ",
    "\U0001f525",
    "\xe9",
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def append_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def make_clean_listings(
    count: int, market_id: int = 1, first_id: int = 0
) -> list[dict]:
    """Generate valid listings whose price depends on square footage and bedroom count."""
    rng = random.Random(first_id)
    rows = []
    for listing_id in range(first_id, first_id + count):
        sqft = rng.randrange(700, 4500)
        beds = rng.randint(1, 6)
        rows.append(
            {
                "listing_id": listing_id,
                "price": f"${180 * sqft + 12_000 * beds + rng.randrange(40_000):,}",
                "beds": str(beds),
                "baths": str(rng.randint(2, 8) / 2),
                "sqft": str(sqft),
                "days_on_market": str(rng.randrange(-2, 90)),
                "status": rng.choice(["ACTIVE", "PENDING", None]),
                "market_id": market_id,
            }
        )
    return rows


def make_leaf(price: float, samples: int = 10, impurity: float = 1.0) -> dict:
    return {"mean_price": price, "samples": samples, "impurity": impurity}


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def pick(*values, edge_cases=INVALID_NUMBERS, edge_case_rate=0.06):
        return rng.choice(edge_cases if rng.random() < edge_case_rate else values)

    def make_timestamp() -> datetime:
        return START + timedelta(minutes=30 * rng.randrange(200))

    def make_request_fields() -> dict:
        sqft = str(rng.randrange(400, 5000))
        return {
            "beds": pick("1", "2", "3", "3", " 4\t", "+5", "0", "-1", "3.0", "11"),
            "baths": pick(
                "1", "2", "2.", ".5", "25e-1", "2.25", "0", "-0", "-3", "\x0b10\n"
            ),
            "sqft": pick(
                sqft, sqft, sqft, "1500", "2500", "3500", "0", "-800", "9" * 18
            ),
            "days_on_market": pick(
                "0", "1", "2", "40", "366", "-1", "-3", "-0.5", None, "7", "9"
            ),
            "status": rng.choice(STATUSES),
        }

    def make_home_fields() -> dict:
        market_id = rng.choice(
            [7] * 12 + [None, 8, 8, 8, 8, 9, 9, -1, rng.randrange(10, 22)]
        )
        price = f"${rng.randrange(100, 900) * 1000:,}"
        price = pick(price, price, price, "$450,000", "450e3", "0", "-5", " $ 1,2,3.5 ")
        return {
            "price": "$333,333.33" if market_id == 9 else price,
            **make_request_fields(),
            "market_id": market_id,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_tree(features: list[str], depth: int) -> list[dict]:
        nodes = [make_leaf(rng.randrange(200_000, 900_000) / 1.07, 2**depth, 9e9)]
        for node in nodes:
            if node["samples"] > 1 and rng.random() < 0.85:
                feature = rng.choice(features)
                thresholds = (
                    [1500.0, 2500.0, 700.0]
                    if "sqft" in feature
                    else [-0.5, 0.0, 1.0, 2.0]
                )
                node.update(feature=feature, threshold=rng.choice(thresholds))
                node.update(left_child=len(nodes) + 1, right_child=len(nodes))
                for _ in range(2):
                    price = rng.randrange(200_000, 900_000) / 1.07
                    impurity = node["impurity"] * rng.random()
                    nodes.append(make_leaf(price, node["samples"] // 2, impurity))
        return nodes

    listings = [
        {
            "listing_id": listing_id,
            **make_home_fields(),
            "address": pick("1 Elm Row", "1 elm row"),
            "remarks": pick('A "view",\r\nand a caf\xe9', "long " * 2000),
            "scraped_at": pick(make_timestamp(), edge_cases=[None]),
        }
        for listing_id in range(-5, 395)
    ]
    listings.append({"listing_id": 2**63 - 1, "status": "AUCTION", "market_id": 99})

    changes = []
    for change_id in range(300):
        listing_id = rng.choice([3, rng.randrange(350, 450), rng.randrange(350, 450)])
        change = {"change_id": change_id, "listing_id": listing_id}
        change["changed_at"] = START + timedelta(days=rng.randrange(3))
        is_delete = rng.random() < 0.25
        changes.append(
            change
            | {"is_delete": is_delete}
            | ({} if is_delete else make_home_fields())
        )

    non_finite = [None, math.nan, math.inf, -math.inf]
    archive = [
        {
            "archive_id": pick(i // 2, edge_cases=[None]),
            "price": pick(rng.randrange(9) * 1e5, edge_cases=non_finite),
            "beds": pick(0, 3, 40, edge_cases=[None]),
            "baths": pick(0.0, 2.5, edge_cases=non_finite),
            "sqft": pick(0, 1500, 2600, 999_999_999, edge_cases=[None]),
            "days_on_market": pick(-1, 0, 30, edge_cases=[None]),
            "status": rng.choice(STATUSES),
        }
        for i in range(120)
    ]

    requests = [
        {"request_id": i, "received_at": make_timestamp(), **make_request_fields()}
        for i in range(300)
    ]
    requests[1].update(
        beds="3", baths="2", sqft=str(2**63 - 1), days_on_market=str(2**63 - 1)
    )
    requests[2].update(beds="3", baths="2", sqft=str(2**63))
    requests[3].update(beds="0" * 40 + "3", baths="2", sqft="900", status="FOR RENT")

    posts = []
    for post_id in range(200):
        params = [
            f"{name}={text}"
            for name, text in make_request_fields().items()
            if text is not None
        ]
        params += rng.sample(
            ["", "beds", "%62eds=2", "Beds=9", "x=%zz", "status=%FF+a=b"], 2
        )
        body = pick(
            "&".join(params), edge_cases=[None, "", '{"beds": 3}', "beds=3&baths=%"]
        )
        method = pick("POST", edge_cases=["GET", "HEAD", "post"], edge_case_rate=0.2)
        posts.append(
            {
                "post_id": post_id,
                "received_at": make_timestamp(),
                "http_method": method,
                "body": body,
            }
        )

    predictions = []
    for prediction_id in range(900):
        run_id = rng.choice([1, 1, 1, 2, 3, 4, rng.randrange(5, 60)])
        price = 300_000.0 if run_id in (2, 3) else rng.randrange(-1, 10) * 100_000.0
        error = 0 if run_id == 2 else rng.choice([0, 500, -500, rng.uniform(-9e4, 9e4)])
        predictions.append(
            {
                "prediction_id": prediction_id,
                "run_id": run_id,
                "logged_at": make_timestamp(),
                "phase": pick("train", "test", "cv", edge_cases=["TEST", ""]),
                "candidate_no": pick(0, 1, 2, edge_cases=[None]),
                "fold": pick(0, 1, 2, edge_cases=[None]),
                "price": pick(price, edge_cases=non_finite),
                "prediction": pick(price + error, edge_cases=non_finite),
            }
        )

    base_features = [
        "sqft",
        "baths",
        "status_encoded",
        "bed_bath_ratio",
        "sqft_per_room",
        "is_luxury",
    ]
    base_features += ["size_category_encoded", "days_on_market_log"]
    # Models 2 and 3 share a live_from timestamp, model 4 has no trees, model 5 has a single leaf,
    # and the latest model is not the last to go live.
    models = [
        (1, START + timedelta(hours=10), ["sqft", "lot_acres", "never_tested"]),
        (2, START + timedelta(days=1), base_features),
        (3, START + timedelta(days=1), base_features),
        (4, START + timedelta(days=3, hours=6), base_features),
        (5, START + timedelta(days=3, hours=12), base_features),
        (6, START + timedelta(days=1, hours=12), [*base_features, "lot_acres"]),
    ]
    forests = {
        1: [make_tree(["sqft", "lot_acres"], 3) for _ in range(3)],
        2: [make_tree(base_features, 4) for _ in range(2)],
        3: [make_tree(base_features, 4), [make_leaf(400_000.0)]],
        5: [[make_leaf(500_000.0)]],
        6: [make_tree([*base_features, "lot_acres"], 6) for _ in range(9)],
    }
    trees = [
        (model_id, nodes) for model_id, forest in forests.items() for nodes in forest
    ]
    tree_ids = rng.sample(range(1000), len(trees))

    return {
        "listings": listings,
        "listing_changes": add_duplicates(changes),
        "archived_listings": add_duplicates(archive),
        "price_requests": add_duplicates(requests),
        "form_posts": add_duplicates(posts),
        "logged_predictions": predictions,
        "forest_models": [
            dict(zip(SCHEMAS["forest_models"], model)) for model in models
        ],
        "forest_trees": [
            {"tree_id": tree_id, "model_id": model_id, "nodes": nodes}
            for tree_id, (model_id, nodes) in zip(tree_ids, trees)
        ],
        "market_requests": add_duplicates(
            [
                request | {"market_id": rng.choice([None, *range(7)])}
                for request in requests
            ]
        ),
        "market_trees": [
            {"tree_id": tree_id, "market_id": model_id % 4, "nodes": nodes}
            for tree_id, (model_id, nodes) in zip(tree_ids, trees)
        ],
    }

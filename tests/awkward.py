"""Generate a small edge-case dataset. All content is synthetic, including the corrupted text.

The data spans the DST transition on 10 March 2024, when the test session's time zone skips an hour.
"""

import datetime
import json
import math
import random
from pathlib import Path

from pyspark.sql.types import StructType

from cardrisk import schemas
from cardrisk.schemas import PCA_COLUMNS, FEATURES, VELOCITY_FEATURES
from tests.support import write_rows

DST_GAP_TIME = datetime.datetime(2024, 3, 10, 2, 30)
CARD_IDS = [
    "busy",
    "Busy",
    "busy ",
    "",
    "é",
    "é",
    "～",
    "\U0001f4b3",
    'it\'s \\ "odd"',
    "x" * 300,
    "null",
]
MODEL_VERSIONS = ["v1", "v2", "quoted", "cut", "trailing", "unknown", "", None]

PAYLOADS = [
    None,
    "",
    "null",
    "3",
    "{}",
    '[{"amount": 1}]',
    '{"amount": 1} trailing',
    '{"amount": 1}]',
    '{"amount": 1}, {"amount": 2}',
    '{"amount": 1}], "items": [{"amount": 2}',
    '{"amount":',
    "{'amount': 1}",
    '{"amount": 01}',
    '{"amount": 0}',
    ' {\n"amount"\t: 2e1 } ',
    '{"amount": -1}',
    '{"amount": null}',
    '{"amount": true}',
    '{"amount": "2.5", "extra": {"a": 1, "a": [null]}}',
    '{"amount": " +.5E1 "}',
    '{"amount": "5."}',
    '{"amount": "1d"}',
    '{"amount": "0x1p3"}',
    '{"amount": "NaN"}',
    '{"amount": "Infinity"}',
    '{"amount": "1e999"}',
    '{"amount": ""}',
    '{"amount": "1\\n"}',
    '{"Amount": 5}',
    '{"amount": "bad", "amount": 7}',
    '{"amount": 7, "amount": "bad"}',
    '{"\\u0061mount": 12345678901234567890123}',
    '{"amount": 5, "card_id": 7}',
    '{"amount": 5, "card_id": ["busy"]}',
    '{"amount": -5, "card_id": false}',
    '{"amount": 5, "card_id": null}',
    '{"amount": 5, "card_id": "7"}',
    '{"amount": 5, "tx_count_1h": null, "amount_avg_7D": "3"}',
    '{"amount": 5, "amount_avg_7d": "ignored", "terminal_risk": 9, "_seal": 1, "broken": "x"}',
    '{"amount": 5, "tx_count_24h": false, "v1": null}',
    '{"amount": 5, "v28": null}',
    '{"amount": 5, "v2": [1]}',
    '{"amount": 5, "v2": {"a": 1}}',
    '{"amount": 5, "v29": "ignored", "V1": "ignored"}',
]

CSV_FILES = {
    "plain.csv": [
        "Time,V1,Amount,Class",
        '90.5,1.5,10,"1"',
        '90.5,1.5,10,"1"',
        "",
        " ",
        "0.0000005,NA,-3,1.9",
        "-0.0000014,1e999, 2e1 ,-0.5",
        '5970600,"1,5","7",2',
        "Time,V1,Amount,Class",
        "1,1,1",
        "1,1,1,0,",
        "1,1,,0",
        "1,1,1d,0",
        "1,1,1e999,0",
        "1,1,NaN,0",
        "1,1,1,3e9",
        "1,1,1,2147483647.5",
        ",1,1,0",
        "1e30,1,1,0",
        "x,1,x,x",
    ],
    "Quoted é+%20.csv": [
        '"note","ts","v1","V2","v2","amount","class","class"',
        '"a, ""b"", c",2024-03-10 02:30:00,,2,3,5,0,1',
        f'"{"long, " * 2000}","2024-03-01 12:00:00.123456",1,2,3,5,1,0',
        "x,2024-02-30 00:00:00,1,2,3,5,0,0",
        "x,2024-03-01,1,2,3,5,0,0",
        "x,2024-03-01T12:00:00,1,2,3,5,0,0",
        "x,2024-03-01 24:00:00,1,2,3,5,0,0",
        "x,2024-03-01 12:00:00.1234567,1,2,3,5,0,0",
    ],
    "both times.csv": ["ts,Time,amount,Amount,Class", "never,7,1,2,0"],
    "timeless.csv": ["Amount,Class", *(f"{i},{i % 2}" for i in range(40))],
    "unlabelled.csv": ["Time,Amount,label", "0,5,0"],
    "no amount.csv": ["Time,AMOUNT,Class", "0,5,0", "0"],
    "header only.csv": ["Time,Amount,Class"],
    "blank header.csv": ["", "1,2,3"],
}


def _seconds(count: float) -> datetime.timedelta:
    return datetime.timedelta(seconds=count)


def _random_card_id(rng: random.Random) -> str:
    return "busy" if rng.random() < 0.4 else rng.choice(CARD_IDS)


def _random_components(rng: random.Random, shift: float) -> dict:
    values = {
        name: round(rng.gauss(shift * (i % 3), 1), 1)
        for i, name in enumerate(PCA_COLUMNS)
    }
    values[rng.choice(PCA_COLUMNS[:5])] = rng.choice(
        [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
    )
    low_cardinality = {
        "v24": float(rng.randrange(4 if shift else 3)),
        "v25": float(rng.randrange(4)),
    }
    return (
        values
        | low_cardinality
        | {"v26": float(rng.random() < 0.3 + shift / 9), "v27": 1.0, "v28": None}
    )


def payments(rng: random.Random, num_rows: int = 900) -> list[dict]:
    """Generate payments on a coarse time grid, so ties and exact window boundaries are common. Ids are not time-ordered."""
    rows = []
    for id in rng.sample(range(-num_rows, 3 * num_rows), num_rows):
        offset = rng.choice([0, 0, 1, 7, -7, 14, -13]) * 86400 + rng.choice(
            [0, 0, 3600, -3600, 1800, 77400]
        )
        jitter = rng.choice([0, 0, 0, 1e-6, -1e-6, rng.uniform(0, 7200)])
        amount = rng.choice(
            [
                0.0,
                -12.5,
                0.01,
                1 / 3,
                *(round(rng.expovariate(0.02), 2) for _ in range(4)),
            ]
        )
        rows.append(
            {
                "id": id,
                "ts": DST_GAP_TIME + _seconds(offset + jitter),
                "card_id": _random_card_id(rng),
                "amount": amount,
            }
            | _random_components(rng, 0.3)
            | {"v23": None, "label": rng.choice([0, 0, 0, 0, 0, 1, None, 2])}
        )
    rows[0]["amount"] = 1e15
    rows[1] |= {"card_id": "zero divisor", "amount": -0.000001}
    rows[2] |= {"card_id": "idle", "ts": DST_GAP_TIME - datetime.timedelta(days=40)}
    return rows


def baseline(rng: random.Random, num_rows: int = 403) -> list[dict]:
    return [
        {
            "id": id,
            "ts": DST_GAP_TIME - _seconds(rng.randrange(9) * 3000),
            "card_id": _random_card_id(rng),
        }
        | {
            "label": rng.choice([0, 0, 0, 0, 1, 2]),
            "amount": round(rng.expovariate(0.02), 2),
        }
        | _random_components(rng, 0)
        | {name: float(rng.randrange(30)) for name in VELOCITY_FEATURES}
        for id in rng.sample(range(10 * num_rows), num_rows)
    ]


def calls(rng: random.Random, payment_rows: list[dict]) -> list[dict]:
    rows = [
        {"ts": DST_GAP_TIME + _seconds(97 * i), "endpoint": "/score", "payload": body}
        for i, body in enumerate(PAYLOADS)
    ]
    for payment in rng.sample(payment_rows, 150):
        card_id = rng.choice([payment["card_id"], payment["card_id"], None, "new"])
        body = {"card_id": card_id, "amount": rng.choice([0, 5, 9.5])}
        body |= {
            name: rng.choice([None, 3, "4.5"])
            for name in rng.sample(VELOCITY_FEATURES, 2)
        }
        body |= {
            name: round(rng.gauss(0, 1), 1) for name in rng.sample(PCA_COLUMNS, 20)
        }
        endpoint = rng.choice(
            ["/score"] * 9 + ["/metrics", "/health", "/Score", "/score "]
        )
        ts = payment["ts"] + _seconds(rng.choice([0, 0, 3600, 86400, -1e-6]))
        rows.append({"ts": ts, "endpoint": endpoint, "payload": json.dumps(body)})
    rows = [
        row | {"request_id": id}
        for id, row in zip(rng.sample(range(-50, 999), len(rows)), rows)
    ]
    return rows + rng.choices(rows, k=40)


def decisions(rng: random.Random, request_rows: list[dict]) -> list[dict]:
    """Generate decisions with a fraud spike across midnight, high latencies, and responses around the request deadline."""
    midnight = datetime.datetime(2024, 3, 11)
    timestamps = [midnight + _seconds(rng.randrange(-100, 140)) for _ in range(1300)]
    timestamps += [
        DST_GAP_TIME + _seconds(rng.choice([0, 2, 9]) * 86400 + rng.randrange(60) * 30)
        for _ in range(300)
    ]
    timestamps += [
        request["ts"] + _seconds(rng.choice([0, 60, 60.000001, -1e-6]))
        for request in rng.choices(request_rows, k=400)
    ]
    return [
        {
            "id": id,
            "ts": ts,
            "card_id": rng.choice([_random_card_id(rng), _random_card_id(rng), None]),
            "amount": rng.choice([None, -0.0, 5.0, 9.5]),
            "score": rng.choice(
                [
                    0.0,
                    1.0,
                    0.5,
                    0.07,
                    6 * 0.01 + 0.01,
                    round(rng.random(), 2),
                    rng.random(),
                ]
            ),
            "threshold": 0.5,
            "is_fraud": rng.random() < 0.6,
            "model_version": rng.choice(MODEL_VERSIONS),
            "latency_ms": rng.choice(
                [None, 0.0, 5.0, 80.0, 250.0] * 4 + [300.0, 10000.0, 99999.0, -1.0]
            ),
        }
        for id, ts in zip(rng.sample(range(-99, 9999), len(timestamps)), timestamps)
    ]


def reports(rng: random.Random, decision_rows: list[dict]) -> list[dict]:
    decision_ids = [row["id"] for row in decision_rows[1200:]] + [123456]
    rows = [
        {
            "label_id": label_id,
            "decision_id": (
                decision_ids[0] if rng.random() < 0.3 else rng.choice(decision_ids)
            ),
            "reported_at": datetime.datetime(
                2024, 3, rng.randrange(1, 28), rng.choice([0, 12])
            ),
            "label": rng.choice([0, 0, 1, 1, None, 7]),
        }
        for label_id in rng.sample(range(9999), 1800)
    ]
    return rows + rng.choices(rows, k=200)


def _random_tree(rng: random.Random, num_features: int, leaf_stddev: float) -> dict:
    num_splits = rng.randrange(1, 6)
    children = [[None, None] for _ in range(num_splits)]
    for node in range(1, num_splits):
        parent, side = rng.choice(
            [(p, s) for p in range(node) for s in (0, 1) if children[p][s] is None]
        )
        children[parent][side] = node
    leaf_ids = iter(range(-1, -num_splits - 2, -1))
    left, right = zip(
        *(
            [next(leaf_ids) if child is None else child for child in pair]
            for pair in children
        )
    )
    return {
        "split_feature": [rng.randrange(num_features) for _ in range(num_splits)],
        "split_value": [
            rng.choice([0.0, -0.5, 2.0]) + rng.choice([0, 0.0005])
            for _ in range(num_splits)
        ],
        "missing_left": [rng.random() < 0.5 for _ in range(num_splits)],
        "left_child": left,
        "right_child": right,
        "leaf_value": [
            round(rng.gauss(0, leaf_stddev) * 64) / 64 for _ in range(num_splits + 1)
        ],
    }


def models(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate model bundles and trees. The later trees of v2 have all-zero leaves, which triggers early stopping."""
    feature_lists = {"v1": list(FEATURES), "v2": rng.sample(FEATURES, 9), "": []}
    policies = {
        "v1": '{"best_threshold": 0.6}',
        "v2": '{"best_cost": "lost", "best_threshold": 0.5}',
        "quoted": '{"best_threshold": " 0.07"}',
        "cut": '{"best_threshold": 0.9, "best',
        "trailing": '{"best_threshold": 0.9}}',
        "": '{"best_threshold": true}',
    }
    legacy_features = [
        "terminal_risk",
        "amount_avg_7D",
        "amount_avg_7d",
        "card_id",
        "V1",
        "amount",
        "amount",
        "tx_count_1h",
    ]
    bundles = [
        {
            "model_version": version,
            "feature_list": feature_lists.get(version, legacy_features),
            "policy_json": policy,
        }
        for version, policy in policies.items()
    ]
    tree_specs = [("v1", tree_no, 0.4) for tree_no in range(1, 13)] + [
        ("v2", tree_no, 0.5 * (tree_no < 4)) for tree_no in range(1, 58)
    ]
    trees = [
        {"tree_id": id, "model_version": version, "tree_no": tree_no}
        | _random_tree(rng, len(feature_lists[version]), leaf_stddev)
        for id, (version, tree_no, leaf_stddev) in enumerate(reversed(tree_specs))
    ]
    return bundles, trees


def lines() -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, file_lines in CSV_FILES.items()
        for line_no, line in enumerate(file_lines, 1)
    ]


def write_edge_case_dataset(
    output_dir: Path, empty: bool = False, seed: int = 7
) -> str:
    """Write all eight tables. If `empty` is set, only the model tables have rows."""
    rng = random.Random(seed)
    payment_rows = payments(rng)
    request_rows = calls(rng, payment_rows)
    decision_rows = decisions(rng, request_rows)
    for name, rows, schema in (
        ("csv_lines", lines(), schemas.CSV_LINES_SCHEMA),
        ("transactions_raw", payment_rows, schemas.PAYMENTS_SCHEMA),
        ("features_baseline", baseline(rng), schemas.FEATURE_TABLE_SCHEMA),
        ("api_requests", request_rows, schemas.REQUESTS_SCHEMA),
        ("transactions_scored", decision_rows, schemas.DECISIONS_SCHEMA),
        ("decision_labels", reports(rng, decision_rows), schemas.LABEL_REPORTS_SCHEMA),
    ):
        write_rows(output_dir / f"{name}.parquet", [] if empty else rows, schema)
    bundles, trees = models(rng)
    write_rows(
        output_dir / "model_bundles.parquet", bundles, schemas.MODEL_BUNDLES_SCHEMA
    )
    write_rows(
        output_dir / "model_trees.parquet",
        trees,
        StructType(list(schemas.MODEL_TREES_SCHEMA)).add("tree_id", "long"),
    )
    return str(output_dir)

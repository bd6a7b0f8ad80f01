"""Small edge-case tables for tests. All data, including the malformed CSV lines, is synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelcast.schema import TABLE_SCHEMAS

START_TIMESTAMP = 1704067200
SECONDS_PER_DAY = 86400
HOT_USER_ID = 7
PROFILE_USERS = [-3, 0, *range(1, 60), 2**40]
USERS = [*PROFILE_USERS, 900, 901]

SCHEMAS = TABLE_SCHEMAS | {
    "customer": "c_custkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double, l_returnflag string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    None,
    None,
    "",
    " ",
    "empty",
    "a",
    "A",
    "a ",
    "男",
    'say "hi", twice',
    "back\\slash",
    "ｚ",
    "\U00020000",
]
TAGS = [
    None,
    "",
    "|",
    "车厢干净|路线合理",
    " a | b ",
    "x_1|X_1",
    "café|café",
    "🙂",
    "\U00020000\U00020001|②",
]
KEYWORDS = [
    None,
    "[]",
    "['凉快', '省心']",
    "['it\"s', 'Ｋ３']",
    str([f"w{n % 90}" for n in range(2500)]),
]

NUMERIC_CELLS = [
    "1",
    " 12 ",
    '"5"',
    '" 6"',
    "-0",
    "007",
    "0",
    "1",
    "",
    '""',
    " ",
    "+1",
    "1.0",
    "1e3",
    "１",
    "\t1",
    "-",
]
NUMERIC_CELLS += [
    "2147483647",
    "2147483648",
    "-9223372036854775808",
    "9223372036854775808",
    "1.",
    ".5",
    "-2.50",
    "1\r",
]
TEXT_CELLS = [
    "",
    '""',
    "x",
    " x ",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "a\\",
    '"a\\"',
    "东京",
]
TEXT_CELLS += ['"open', 'a"b', '"a"b', ' "a"', "a,b", '"' + '""x,' * 4000 + '"']
CSV_LAYOUTS = {
    "userProfile": "NTTT",
    "action": "NNN",
    "orderHistory": "NNNNTTT",
    "userComment": "NNNTT",
    "orderFuture": "NN",
}


def _actions(rng: random.Random, min_rows: int, user_ids: list[int]) -> list[tuple]:
    """Generate action bursts around midnights, month ends and the Unix epoch, with gaps on exact horizon boundaries."""
    start_times = [
        -40 * SECONDS_PER_DAY,
        -5,
        *(
            START_TIMESTAMP + offset
            for offset in (
                -(10**8),
                -30,
                31 * SECONDS_PER_DAY - 1800,
                70 * SECONDS_PER_DAY,
                152 * SECONDS_PER_DAY - 1,
            )
        ),
    ]
    rows = []
    while len(rows) < min_rows:
        user_id = rng.choice([HOT_USER_ID, *rng.sample(user_ids, 2)])
        timestamp = rng.choice(start_times)
        for _ in range(rng.randint(1, 9)):
            timestamp += rng.choice(
                [0, 0, 1, 7, 599, 600, 1800, 3599, 3600, 36000, 100000]
            )
            action_type = rng.choice([1, 1, 2, 3, 4, 5, 5, 6, 6, 7, 8, 9, 0, 99, None])
            rows += [
                (user_id, action_type, None if rng.random() < 0.03 else timestamp)
            ] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    lines = [("notes.txt", "1,2,3"), ("action_extra.csv", '"')]
    for stem, layout in CSV_LAYOUTS.items():
        for dataset in ("train", "test"):
            column_types = "N" if (stem, dataset) == ("orderFuture", "test") else layout
            file_lines = [
                "\ufeffuserid,first",
                "userid,header",
                "",
                " ",
                ",",
                '"',
                "useridx",
                '"userid"',
            ]
            for _ in range(120):
                valid_cells = [
                    str(rng.choice(USERS)),
                    *(
                        rng.choice("01") if column_type == "N" else "x"
                        for column_type in column_types[1:]
                    ),
                ]
                edge_case_cells = [
                    rng.choice(NUMERIC_CELLS if column_type == "N" else TEXT_CELLS)
                    for column_type in column_types
                ]
                file_lines.append(
                    ",".join(
                        edge_case if rng.random() < 0.3 else valid
                        for valid, edge_case in zip(valid_cells, edge_case_cells)
                    )
                )
            lines += [
                (f"{stem}_{dataset}.csv", text) for text in file_lines + file_lines[-5:]
            ]
    return [
        (line_number, file_name, text)
        for line_number, (file_name, text) in enumerate(lines)
    ]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table. Only unique keys and non-null IDs are guaranteed."""
    rng = random.Random(seed)
    actions = _actions(rng, 1500, USERS[:45] + [900])
    actions += [(HOT_USER_ID, 6, START_TIMESTAMP + 5)] * 400 + [
        (50, 8, START_TIMESTAMP),
        (51, 5, START_TIMESTAMP),
        (52, None, START_TIMESTAMP),
    ]
    timestamps = [timestamp for _, _, timestamp in actions if timestamp is not None]
    late_actions = (
        _actions(rng, 150, USERS[35:])
        + rng.sample(actions, 40)
        + [(1, 1, START_TIMESTAMP + 400 * SECONDS_PER_DAY + n) for n in (0, 9)]
    )
    orders = [
        (
            order_id,
            rng.choice([HOT_USER_ID, rng.choice(USERS)]),
            rng.choice(timestamps) + rng.choice([0, 0, 599, 600]),
        )
        + (rng.choice([0, 1, 1, None, 5]), *rng.choices(TEXTS, k=3))
        for order_id in range(150)
    ]
    comments = [
        (
            rng.choice([HOT_USER_ID, *rng.sample(USERS[20:], 2)]),
            rng.choice([None, 3, 3, 9999, rng.randrange(150), rng.randrange(150)]),
            rng.choice([None, math.nan, 0.1, 0.1, 5.0, 4.5, 10.0, -1.0]),
            rng.choice(TAGS),
            rng.choice(KEYWORDS),
        )
        for _ in range(200)
    ]
    amounts = [None, math.nan, 1.0, 2.5, 40.0]
    vectors = [[rng.gauss(mean, 1) for _ in range(64)] for mean in [0] * 25 + [3] * 10]
    vectors += [
        vectors[0],
        None,
        [],
        [1.0] * 63,
        [math.nan] * 64,
        [math.inf] + [0.0] * 63,
        [None] + [0.0] * 63,
    ]
    return {
        "user_profile": [
            (user_id, *rng.choices(TEXTS, k=3)) for user_id in PROFILE_USERS
        ],
        "user_action": rng.sample(actions, len(actions)),
        "late_action": [(*row, rng.choice([-1, 2, 10])) for row in late_actions],
        "order_history": orders,
        "order_future": [
            (user_id, rng.choice([0, 0, 0, 1, 1, None, None, 2, -1]))
            for user_id in USERS
            if user_id % 11 != 5
        ],
        "user_comment": comments + comments[:10],
        "csv_line": _generate_csv_lines(rng),
        "customer": [(customer_id,) for customer_id in range(12)],
        "orders": [
            (order_id, rng.choice([None, 1, 1, 77, rng.randrange(10)]))
            for order_id in range(60)
        ],
        "lineitem": [
            (
                rng.choice([4, rng.randrange(10, 70)]),
                rng.choice([None, *range(9)]),
                *rng.choices(amounts, k=2),
            )
            + (rng.choice(TEXTS),)
            for _ in range(200)
        ],
        "embeddings": list(enumerate(vectors)),
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as ``NAME.parquet``; tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

"""Copy a data directory and append edge-case rows. All added rows, including malformed lines, are synthetic."""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WORD_TABLES = ("lexicon", "modifiers", "emoji_names", "stop_words", "word_vectors")
POST_TABLES = (
    "submissions",
    "raw_posts",
    "stored_posts",
    "post_docs",
    "rated_posts",
    "feature_store",
)

TEXT_FRAGMENTS = [
    *"good GOOD! bad (bad) :) <3 very VERY slightly super not isn't NEVER but BUT, no least or the".split(),
    *("kind of", "at least", "never so", "without a doubt", "nice try"),
    *"!! ?? ? 😀 😡😀 ❤\ufe0f 🦩 ads ad ad's boss bos s 5's 42 ٣٤ x² _x budget Campaign 広告 𝐀𝐁".split(),
    *"#AI ##ai #Café # @ann @Ann @ me@mail.example @bo-b".split(),
    *"http http://a.example/#top HTTP://A awww www.a.example [ ] ]( ) [a](b) [a](http://b)".split(),
    *('"', '""', ",", "\\", '\\"', "'", "NA", "e\u0301", "\u200b", "\ufeff", "\0"),
    *("extraordinarily", "extraordinarilyy"),
]
SEPARATORS = [" "] * 8 + [
    "",
    "  ",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
]

EPOCHS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -0.5,
    1739167200.0,
    1740420000.0,
    1739200000.123456,
    9.2e9,
    1.74e12,
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "soon",
        " 2025-02-01",
        "2025-02-01 ",
        "2025-02-01\n",
        "2025-2-1",
        "2025-02-30",
        "2025",
        "-1.5",
        "1e9",
    ),
    *(
        "2025-02-01",
        "2025-02-01Z",
        "2025-02-01 10:00",
        "2025-02-01 24:00:00",
        "2025-02-01T23:59:60",
        "0000-01-01",
    ),
    *(
        "2025-02-01T23:30:00-08:00",
        "2025-02-01 00:10:00.25+05:30",
        "2025-02-01T06:00:00Z",
    ),
    *("1738368000.5", "99999999999"),
]
MALFORMED_LINES = [
    *(
        None,
        "",
        " \u3000",
        "null",
        "[1, 2]",
        "7",
        '"post_id"',
        "{}",
        '{"post_id": ""}',
        '{"post_id": 7}',
    ),
    *(
        '{"post_id": "a"',
        '{"post_id": "a"} x',
        '{"post_id": "a"}{"post_id": "b"}',
        '{"post_id": "a"}]',
    ),
    "{'post_id': 'a'}",
    *(
        '{"post_id": "a"}, 5',
        '{"Post_ID": "a"}',
        '{"inner": {"post_id": "a"}}',
        ' {"post_id": "a"} ',
    ),
    '{"post_id": "\\u00e9", "score": 5.0, "num_comments": "5", "title": 5, "text": ["x"], "created_utc": true}',
    '{"post_id": "b", "score": 9223372036854775808, "num_comments": -9223372036854775808, "created_utc": 1.7e9}',
    '{"post_id": "c", "score": 1e3, "author": null, "created_utc": 1738368000, "a b.c": {}, "": []}',
]


def generate_edge_case_texts(count: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    lengths = (
        rng.choice([1, 2, 3, 8, 20, 109, 110, 111, 300]) for _ in range(count - 4)
    )
    random_texts = (
        "".join(rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS) for _ in range(n))
        for n in lengths
    )
    return [None, "", " \n", "ALL GOOD VERY BAD", *random_texts]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(7)
    texts = itertools.cycle(generate_edge_case_texts(120, seed=7))
    start = datetime(2025, 2, 1, tzinfo=UTC)

    def make_post(**overrides) -> dict:
        return {
            "platform": "Reddit",
            "author": rng.choice([None, "", "None", "ann", "Ann", "unknown"]),
            "title": rng.choice([None, "", "NA", 'a "b",\r\nc']),
            "text": next(texts),
            "score": rng.choice([None, -5, 0, 3, 10**12]),
            "num_comments": rng.choice([None, -1, 0, 3]),
            "created_utc": rng.choice(EPOCHS),
            **overrides,
        }

    # One hot key holds a third of the snapshots, and a post's subreddit can change between snapshots.
    snapshots = [
        make_post(
            id=rng.choice(["007", "1e3", "hot", "hot", f"s{i}", f"s{i // 3}"]),
            selftext=next(texts),
            subreddit=rng.choice(["marketing", "Marketing", "socialmedia", "other"]),
            fetched_at=start + timedelta(days=i % 9, microseconds=i),
        )
        for i in range(120)
    ]
    rated_posts = [
        {
            "post_id": i // 2,
            "text": next(texts),
            "created_at": TIMESTAMP_STRINGS[i % len(TIMESTAMP_STRINGS)],
            "sentiment": rng.choice([None, float("nan"), 0.2, -0.2, 0.21, -0.9, 0.9]),
            "topic_label": rng.choice([None, 0, 9]),
        }
        for i in range(300)
    ]
    timestamps = [
        None,
        start + timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    ]
    docs = MALFORMED_LINES + [
        json.dumps({"post_id": "t", "text": next(texts), "created_utc": t})
        for t in TIMESTAMP_STRINGS
    ]
    return {
        "submissions": snapshots + snapshots[:20],
        "raw_posts": [
            make_post(post_id=f"0{i}", created_utc=rng.choice(timestamps))
            for i in range(120)
        ],
        "stored_posts": [
            make_post(_id=f"z{i}", post_id=rng.choice(["hot", f"p{i}", f"p{i // 4}"]))
            for i in range(120)
        ],
        "post_docs": [{"line_id": -1 - i, "doc": doc} for i, doc in enumerate(docs)],
        "rated_posts": rated_posts + rated_posts[:40],
        "feature_store": [
            make_post(
                post_id=f"p{i}", created_utc=1.0, campaign=rng.choice([None, "x"])
            )
            for i in range(40)
        ],
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rows_by_table = _build_edge_case_rows()
    for name in (*POST_TABLES, *WORD_TABLES):
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )

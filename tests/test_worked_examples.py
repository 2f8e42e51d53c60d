"""Test plans on small synthetic tables against hand-computed results."""

import math
from datetime import UTC, date, datetime

import pytest

from forumlens import schemas
from forumlens.plans import ingestion, reports, sentiment
from forumlens.runtime import run_concurrently
from tests.support import PlanResults, assert_same_rows

SECONDS_PER_DAY = 86_400.0
POLL_TIMES = [datetime(2025, 1, 1, *time) for time in ((0, 0), (1, 30), (4, 0))]
TABLES = {
    # Post a is polled three times, out of order and with one duplicate row. Post c has a timestamp in milliseconds.
    "submissions": [
        (
            post_id,
            author,
            None,
            text,
            score,
            created_utc,
            num_comments,
            subreddit,
            POLL_TIMES[poll_index].replace(tzinfo=UTC),
        )
        for post_id, author, text, score, created_utc, num_comments, subreddit, poll_index in [
            ("a", "ann", "good", 2, 0.0, None, "ads", 2),
            ("a", "ann", "bad", 5, 0.0, 1, "ads", 0),
            ("a", "ann", "bad", 9, 0.0, 4, "ads", 1),
            ("a", "ann", "bad", 9, 0.0, 4, "ads", 1),
            ("b", None, None, 0, 60.0, 0, "ads", 0),
            ("c", "cy", "good", 0, 1.7e12, 0, "seo", 1),
            ("d", "di", "bad", 0, 30 * SECONDS_PER_DAY, 0, "ads", 1),
        ]
    ],
    "raw_posts": [
        ("Other", "r", None, None, "raw", 1, datetime(1970, 1, 2, tzinfo=UTC), 1)
    ],
    "stored_posts": [("x", "Reddit", "s", None, None, "stored", 1, math.nan, 1)],
    "post_docs": list(
        enumerate(
            [
                '{"n": 1, "x": {"n": 2}}',
                '{"n": "1", "N": null}',
                '{"n": 2.5}',
                "{}",
                '{"n": 1',
                "[1]",
            ]
        )
    ),
    "rated_posts": [
        (1, None, "#A #a #b", "2025-01-01", 0.1, None),
        (2, None, "#c #b", "2025-01-01T23:00:00-02:00", -0.5, None),
        (3, None, "#a", "2025-01-02", math.nan, None),
        (4, None, "#b", "2025-01-04", -0.2, None),
        (5, None, "#undated", "soon", 0.9, None),
        *[(6, None, "email lists, the budget", "2025-01-05", 0.9, None)] * 9,
        (7, None, "Email 42 list, the #budget", "2025-01-05", 0.3, None),
    ],
    "lexicon": [("good", 1.0), ("bad", -7.0)],
    "modifiers": [],
    "emoji_names": [],
    "stop_words": [("the", "cloud")],
}
EXPECTED = {
    ingestion.ingest_counts: [
        ("ads", 6, 3, 3, POLL_TIMES[0], POLL_TIMES[2]),
        ("seo", 1, 1, 1, POLL_TIMES[1], POLL_TIMES[1]),
    ],
    ingestion.engagement_growth: [
        *(
            (post_id, POLL_TIMES[poll_index], 1, None, None, None, None)
            for post_id, poll_index in zip("abcd", (0, 0, 1, 1))
        ),
        ("a", POLL_TIMES[1], 2, 1.5, 4, 3, False),
        ("a", POLL_TIMES[2], 3, 2.5, -7, None, True),
    ],
    ingestion.union_feeds: [
        (
            "submissions",
            "Reddit",
            "a",
            "ann",
            None,
            "good",
            2,
            datetime(1970, 1, 1),
            None,
            "ads",
        ),
        (
            "submissions",
            "Reddit",
            "a",
            "ann",
            None,
            "bad",
            5,
            datetime(1970, 1, 1),
            1,
            "ads",
        ),
        *[
            (
                "submissions",
                "Reddit",
                "a",
                "ann",
                None,
                "bad",
                9,
                datetime(1970, 1, 1),
                4,
                "ads",
            )
        ]
        * 2,
        (
            "submissions",
            "Reddit",
            "b",
            "None",
            None,
            None,
            0,
            datetime(1970, 1, 1, 0, 1),
            0,
            "ads",
        ),
        ("submissions", "Reddit", "c", "cy", None, "good", 0, None, 0, "seo"),
        (
            "submissions",
            "Reddit",
            "d",
            "di",
            None,
            "bad",
            0,
            datetime(1970, 1, 31),
            0,
            "ads",
        ),
        (
            "raw_posts",
            "Other",
            "r",
            None,
            None,
            "raw",
            1,
            datetime(1970, 1, 2),
            1,
            None,
        ),
        ("stored_posts", "Reddit", "s", None, None, "stored", 1, None, 1, None),
    ],
    # Four of the six lines are valid JSON objects.
    ingestion.post_doc_fields: [
        ("n", "number", 2, 0.5, 0),
        ("n", "string", 1, 0.25, 1),
        ("N", "null", 1, 0.25, 1),
        ("x", "object", 1, 0.25, 0),
    ],
    # The second post falls on January 2 after conversion to UTC.
    reports.daily_top_hashtags: [
        (date(2025, 1, day), *rest)
        for day, *rest in [
            *((1, 1, "a", 2, 0), (1, 2, "b", 1, 0)),
            *((2, 1, "a", 1, 2), (2, 2, "b", 1, 1), (2, 3, "c", 1, 0)),
            *((4, 1, "b", 1, 0), (5, 1, "budget", 1, 0)),
        ]
    ],
    reports.hashtag_sentiment: [
        ("a", 2, 0.1, 0, 0),
        ("b", 3, -0.2, 0, 1),
        ("c", 1, -0.5, 0, 1),
        ("budget", 1, 0.3, 1, 0),
    ],
    # 10 of 30 tokens are "email", always followed by "list". The likelihood under independence is (1/3)^10 (2/3)^20.
    reports.polarity_collocations: [
        ("positive", "email", "list", 10, 2 * (10 * math.log(3) + 20 * math.log(1.5)))
    ],
    # "good" scores 1 / sqrt(1 + 15) and "bad" -7 / sqrt(49 + 15). Day 1 has posts a (latest text "good") and b (null text).
    sentiment.subreddit_sentiment_trend: [
        ("ads", date(1970, 1, 1), 2, 0.125, 0.125),
        ("ads", date(1970, 1, 31), 1, -0.875, -0.375),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")

    def make_write_task(table_name):
        df = spark.createDataFrame(
            TABLES[table_name], getattr(schemas, table_name.upper())
        )
        return lambda: df.write.parquet(f"{data_dir}/{table_name}.parquet")

    run_concurrently(spark, *map(make_write_task, TABLES))
    return PlanResults(spark, str(data_dir), *EXPECTED)


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_hand_computed_result(result, plan):
    assert_same_rows(result[plan], EXPECTED[plan])

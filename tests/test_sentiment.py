import math
from types import SimpleNamespace

import pytest

from forumlens import schemas
from forumlens.plans.sentiment import sentiment_full_rules
from forumlens.sources.word_tables import Lexicon
from tests import brute_force
from tests.support import assert_same_rows, read_rows

VALENCES = {
    "good": 2.0,
    "bad": -2.5,
    "kind": 1.5,
    "no": -1.0,
    "problem": -1.5,
    "super": 1.0,
    ":)": 1.25,
}
MODIFIERS = [
    *((word, "booster", 0.293) for word in ("very", "so", "super")),
    ("slightly", "booster", -0.293),
    *((word, "negator", -0.74) for word in ("not", "never", "without")),
    ("no problem", "idiom", 1.75),
    ("stuck the landing", "idiom", 1.5),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    emoji = [("👍", "good sign"), ("😡", "very bad face")]
    return Lexicon(
        spark.createDataFrame(VALENCES.items(), schemas.LEXICON),
        spark.createDataFrame(MODIFIERS, schemas.MODIFIERS),
        spark.createDataFrame(emoji, schemas.EMOJI_NAMES),
    )


def test_full_rules_match_reference_implementation(spark, awkward_dir):
    valences = {
        row["token"]: row["valence"] for row in read_rows(awkward_dir, "lexicon")
    }
    modifiers = read_rows(awkward_dir, "modifiers")
    boosters, negators, idioms = (
        {row["token"]: row["weight"] for row in modifiers if row["kind"] == kind}
        for kind in ("booster", "negator", "idiom")
    )
    emoji = {
        row["emoji"]: row["description"]
        for row in read_rows(awkward_dir, "emoji_names")
    }
    lexicon = SimpleNamespace(
        boosters=boosters, negators=negators, idioms=idioms, emoji=emoji
    )
    expected = [
        (
            post["post_id"],
            *brute_force.full_sentiment(
                brute_force.strip_links(post["text"]), valences, lexicon
            ),
        )
        for post in read_rows(awkward_dir, "raw_posts")
    ]
    assert_same_rows(sentiment_full_rules(spark, awkward_dir), expected)

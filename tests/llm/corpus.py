"""Small test corpora. All texts, including the abusive and junk examples, are synthetic."""

import random

from tests.support import plan_nodes

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Extra columns whose names collide with the operators' internal columns or need quoting.
CLASHING_COLUMNS = (
    "row",
    "id",
    "node",
    "size",
    "draw",
    "rank",
    "run",
    "hash",
    "result",
    "Step",
    "a.b",
)
INSULTS = ("nitwit", "dunderhead", "blockhead")

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "ONE",
        "a  b\tc\nd",
        "x\x1cy\x85z\xa0w v\u3000u",
    ),
    *(
        "ÉCOLE école e\u0301cole",
        "ΟΔΟΣ οδός İstanbul ẞ ǅ",
        "広告の予算 🦩🦩 ٣٤ x² Ⅻ",
        "don't I'LL we've 's '' 1,234.5",
    ),
    *(
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof",
        "\0 \ufeff \u200b \U0010ffff",
        "</w> a</w>",
        " \u0301a",
    ),
    *("a" * 300, "ab" * 40 + "!" * 90, "é" * 33),
]


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def clashing_values(df) -> set:
    return {row[name] for row in df.collect() for name in CLASHING_COLUMNS}


def count_text_shuffles(df) -> int:
    """Count the exchanges in the query plan that include the document text column."""
    exchanges = (node for node in plan_nodes(df) if "Exchange" in node.nodeName())
    return sum("text:string" in node.schema().catalogString() for node in exchanges)


def prose(rng: random.Random, n_words: int) -> str:
    syllables = "ka lo mi ter un sa ve dor pi an".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def abusive(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    for _ in range(3):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    repetitive_text = " ".join(word for word in words[:3] for _ in range(n_words // 3))
    return rng.choice(
        [
            " | ".join(words),
            " ".join(f"{word.upper()}!!" for word in words),
            repetitive_text,
        ]
    )


def generate_labelled_documents(
    n_docs: int, seed: int
) -> list[tuple[int, str, int, int]]:
    """Generate (doc_id, text, quality, toxic) rows in which a fifth of the texts are abusive and a fifth are junk."""
    rng = random.Random(seed)
    generators = (abusive, junk, prose, prose, prose)
    return [
        (
            i,
            generators[i % 5](rng, rng.randint(20, 120)),
            int(i % 5 != 1),
            int(i % 5 == 0),
        )
        for i in range(n_docs)
    ]


def connected_component_ids(ids: list, has_edge) -> list:
    """Return the smallest non-null id in each row's connected component, as defined by ``has_edge(row, other)``."""
    labels = list(range(len(ids)))
    for row in range(len(ids)):
        for other in range(row):
            if labels[row] != labels[other] and has_edge(row, other):
                labels = [
                    labels[other] if label == labels[row] else label for label in labels
                ]
    components = [
        [i for i, label in zip(ids, labels) if label == row_label and i is not None]
        for row_label in labels
    ]
    return [min(member_ids, default=None) for member_ids in components]

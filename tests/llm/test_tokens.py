"""Test byte-pair encoding and token files against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forumlens.errors import ConfigurationError, MissingInputError
from forumlens.llm.bpe import BytePairTokenizer
from forumlens.llm.kernels import word_memo
from forumlens.llm.kernels.planes import from_planes, to_planes
from forumlens.llm.kernels.tokenizing import (
    build_library_encoder,
    build_rank_array_codec,
)
from forumlens.llm.token_files import read_token_files, write_token_files
from forumlens.llm.vocabularies import tokenizer_file
from tests.llm import corpus

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def definition(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


def reference_token_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def tokenizer(request):
    """Return the definition's file name, its reference tokenizer and its worker state."""
    return (
        request.param,
        Tokenizer.from_str(definition(request.param)),
        {"definition": definition(request.param)},
    )


TEXT_FRAGMENT_STRATEGY = st.one_of(
    st.text(max_size=6),
    st.text("abn' \n", max_size=90),
    st.sampled_from(corpus.EDGE_CASE_TEXTS[1:]),
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENT_STRATEGY, max_size=6).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_tokenizer(tokenizer, texts):
    _, reference, worker_state = tokenizer
    (encode, codec), expected = build_rank_array_codec(worker_state), [
        reference_token_ids(reference, text) for text in texts
    ]
    assert (
        encode(pa.array(texts)).to_pylist()
        == build_library_encoder(worker_state)(pa.array(texts)).to_pylist()
        == expected
    )
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(encode(pa.array(texts))).to_pylist() == decoded


def test_merges_match_reference_across_word_lengths_when_cache_overflows(
    tokenizer, monkeypatch
):
    _, reference, worker_state = tokenizer
    monkeypatch.setattr(word_memo, "_MEMO_BYTES", 2_000)
    rng, (encode, _) = random.Random(0), build_rank_array_codec(worker_state)
    for _ in range(3):
        texts = [
            "the " + "".join(rng.choices("aaeinst", k=length))
            for length in (*range(1, 140), 20_000)
        ]
        assert encode(pa.array(texts)[1:]).to_pylist() == [
            reference_token_ids(reference, text) for text in texts[1:]
        ]


def test_encodes_and_decodes_dataframe(spark, tokenizer):
    name, reference, _ = tokenizer
    texts = [*corpus.EDGE_CASE_TEXTS, "one", corpus.prose(random.Random(1), 60_000)]
    df = spark.createDataFrame(zip(texts, texts), "text string, IDS string").coalesce(2)
    df = corpus.with_clashing_columns(df)
    bpe = BytePairTokenizer.load(spark, tokenizer_file(name))
    ids = [reference_token_ids(reference, text) for text in texts]
    expected = list(
        zip(
            texts,
            ids,
            reference.decode_batch(ids, skip_special_tokens=False),
            ["mine"] * len(texts),
        )
    )
    for result in (bpe.decode(bpe.encode(df)), bpe.round_trip(df)):
        assert result.select("text", "ids", "decoded", "result").collect() == expected
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**12, 200],)], "ids array<long>"
    )
    assert [row.decoded for row in bpe.decode(invalid_ids_df).collect()] == [
        "",
        reference.decode([64, 200]),
    ]


def test_rejects_definition_with_unsupported_bpe_options(spark, tmp_path):
    config = json.loads(definition(WORDS))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ConfigurationError, match="dropout"):
        BytePairTokenizer.load(spark, str(tmp_path / "dropout.json"))


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("highest", [0, 1, 255, 256, 49_407, 2**32 - 1])
def test_plane_encoding_is_lossless(plane_bits, highest):
    ids = np.append(
        np.random.default_rng(0).integers(0, highest + 1, 12), highest
    ).astype(np.uint32)
    planes = to_planes(ids, plane_bits)
    assert len(planes) == max(-(-highest.bit_length() // plane_bits), 1)
    assert (from_planes(planes, plane_bits, len(ids)) == ids).all()


@pytest.fixture(scope="module")
def documents():
    """Return rows sorted by key. The long text forces its task to roll over to a new file."""
    rng = random.Random(2)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a long text " * 180_000,
        *(corpus.prose(rng, 80) for _ in range(60)),
    ]
    keyed_rows = [(3 * i - 20, text, None) for i, text in enumerate(texts)]
    return [(None, "no key", None), *keyed_rows, *[(2**62, "again", None)] * 3]


@pytest.fixture(scope="module")
def stream(documents):
    """Return the expected (key, start, n_tokens, ids) for each document."""
    reference = Tokenizer.from_str(definition(WORDS))
    ids = [
        np.array([*reference_token_ids(reference, text), 1], "<u4")
        for _, text, _ in documents
    ]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    return [
        (key, start, len(token_ids), token_ids.tobytes())
        for (key, *_), start, token_ids in zip(documents, starts, ids)
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_support_full_and_range_reads(
    spark, tmp_path, documents, stream, plane_bits
):
    path = str(tmp_path / "my tokens")
    shuffled = random.Random(3).sample(documents, len(documents))
    df = corpus.with_clashing_columns(
        spark.createDataFrame(shuffled, corpus.DOCUMENTS_SCHEMA)
    )
    write_token_files(
        df,
        path,
        tokenizer_file(WORDS),
        1,
        plane_bits=plane_bits,
        block_ids=500,
        file_ids=2_000,
    )
    # Simulate an orphan file left by a failed task attempt.
    Path(path, "tokens", "000000-lost.planes").write_bytes(b"half a block")
    assert (
        sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
        == stream
    )
    range_df = read_token_files(
        spark, path, first=stream[40][1] - 1, stop=stream[70][1]
    )
    assert sorted(range_df.collect()) == stream[40:70]


def test_blocks_are_readable_without_spark_and_corruption_is_detected(
    spark, tmp_path, documents, stream
):
    output_dir = tmp_path / "tokens"
    df = spark.createDataFrame(documents[-40:], corpus.DOCUMENTS_SCHEMA)
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(output_dir))
    write_token_files(df, str(output_dir), tokenizer_file(WORDS), 1, block_ids=1_000)
    (entry,) = pq.read_table(output_dir / "index").to_pylist()
    file = output_dir / "tokens" / entry["file"]
    chunk = entry["chunks"][2]
    offsets = np.cumsum([chunk["offset"], *chunk["plane_bytes"]])
    low, high = (
        zstandard.decompress(file.read_bytes()[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
    expected = np.frombuffer(b"".join(ids for *_, ids in stream[-40:]), "<u4")[
        2_000:3_000
    ]
    assert [a + 256 * b for a, b in zip(low, high)] == expected.tolist()

    with pytest.raises(ConfigurationError, match="exists already"):
        write_token_files(df, str(output_dir), tokenizer_file(WORDS), 1)
    # Simulate file corruption.
    file.write_bytes(file.read_bytes()[:100] + b"damage" + file.read_bytes()[106:])
    with pytest.raises(Exception, match="ZstdError"):
        read_token_files(spark, str(output_dir)).collect()


def test_rows_with_duplicate_keys_are_ordered_by_text_hash(spark, tmp_path):
    df = spark.createDataFrame(
        [(n % 2, f"text number {n}", None) for n in range(12)], corpus.DOCUMENTS_SCHEMA
    )
    write_token_files(
        df.repartition(3), str(tmp_path / "tokens"), tokenizer_file(WORDS), 1
    )
    reference = Tokenizer.from_str(definition(WORDS))
    sorted_rows = sorted(df.selectExpr("doc_id", "xxhash64(text)", "text").collect())
    expected = [
        np.array([*reference_token_ids(reference, row.text), 1], "<u4").tobytes()
        for row in sorted_rows
    ]
    assert [
        row.ids
        for row in read_token_files(spark, str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    ] == expected

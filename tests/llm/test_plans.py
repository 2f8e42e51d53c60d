"""Test the plans and the corpus pipeline on the standard test tables and on empty tables."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forumlens.llm import plans
from forumlens.runtime import materialize
from forumlens.sources.files import Location
from tests.llm import corpus
from tests.llm.test_collocations import reference_collocations, reference_counts
from tests.llm.test_duplicates import reference_simhash
from tests.support import PlanResults, assert_same_rows, read_rows

PLANS = (
    corpus_pipeline.run,
    plans.embedding_near_duplicates,
    plans.shuffled_shards,
    plans.archived_pages,
    plans.stored_tokens,
    plans.toxicity_scores,
    plans.curriculum_mix,
    plans.simhash_near_duplicates,
    plans.quality_scores,
    plans.bpe_round_trip,
    plans.identified_languages,
    plans.leading_collocations,
)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    return PlanResults(spark, data_dir, *PLANS)


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_rows(data_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / plans.TOKENIZER))


@pytest.fixture(scope="module")
def ids(texts, library):
    return {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_round_trip_matches_reference_tokenizer(result, ids, library):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(library.decode(token_ids, skip_special_tokens=False)),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert_same_rows(result[plans.bpe_round_trip], expected)


def test_stored_tokens_are_contiguous_in_doc_id_order(result, ids):
    ids_with_eos = [np.array([*token_ids, 1], "<u4") for token_ids in ids.values()]
    offsets = np.cumsum([0, *map(len, ids_with_eos)]).tolist()
    assert_same_rows(
        result[plans.stored_tokens],
        list(zip(ids, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos))),
    )


def test_shards_contain_every_document(result, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded.items()
    ]
    assert_same_rows(result[plans.shuffled_shards].drop("shard", "slot"), expected)
    assert_same_rows(
        result[plans.shuffled_shards].select("slot", "shard"),
        [divmod(i, 8) for i in range(len(texts))],
    )


def test_archives_contain_every_page(result, data_dir):
    payloads = dict(
        sorted(
            (row["page_id"], (row["html"] or "").encode())
            for row in read_rows(data_dir, "pages")
        )
    )
    last_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None, True)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload], True)
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(result[plans.archived_pages], expected)


def test_simhash_components_are_consistent_with_reported_fingerprints(result, texts):
    rows = result[plans.simhash_near_duplicates].orderBy("doc_id").collect()
    assert all(
        row.fingerprint == f"{reference_simhash(texts[row.doc_id]):016x}"
        for row in rows[:100]
    )
    fingerprints = [int(row.fingerprint, 16) for row in rows]
    expected = corpus.connected_component_ids(
        list(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert [row.component_id for row in rows] == expected != list(texts)


def test_embedding_duplicates_match_brute_force_within_each_label(result, data_dir):
    ids, vectors, labels = zip(
        *(row.values() for row in read_rows(data_dir, "embeddings"))
    )
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_linked = (normalized @ normalized.T >= 0.98) & np.equal.outer(labels, labels)
    components = corpus.connected_component_ids(ids, lambda a, b: is_linked[a, b])
    expected = [
        (i, int(row.sum()) - 1, component_id, i == component_id)
        for i, row, component_id in zip(ids, is_linked, components)
    ]
    assert_same_rows(result[plans.embedding_near_duplicates], expected)


def test_curriculum_mix_is_within_half_a_document_of_each_source_target(
    result, data_dir, texts
):
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_rows(data_dir, "documents")
    }
    rows = result[plans.curriculum_mix].collect()
    targets_per_weight = []
    assert {row.doc_id: row.size for row in rows} == {
        i: len(text.encode().split()) for i, text in texts.items()
    }
    for rank, source in enumerate(sorted(set(source_by_id.values()))):
        source_rows = [row for row in rows if source_by_id[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        targets_per_weight += [source_rows[0].target / (5, 2, 1)[rank % 3]] * (
            source_rows[0].target < 3 * source_rows[0].source_size
        )
    assert targets_per_weight == pytest.approx(
        [targets_per_weight[0]] * len(targets_per_weight)
    )
    targets = {source_by_id[row.doc_id]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))


@pytest.mark.parametrize(
    ("plan", "label", "n_folds", "fold", "threshold", "least"),
    [
        (plans.toxicity_scores, "toxic", 3, 1, 0.7, 0.85),
        (plans.quality_scores, "quality", 5, 0, 0.3, 0.95),
    ],
)
def test_held_out_labels_are_predicted(
    result, data_dir, texts, plan, label, n_folds, fold, threshold, least
):
    rows = {row.doc_id: row for row in result[plan].collect()}
    assert {i: row.held_out for i, row in rows.items()} == {
        i: zlib.crc32(b"%d" % i) % n_folds == fold for i in texts
    }
    assert all(row.predicted == (row.score >= threshold) for row in rows.values())
    held_out = [
        label_row
        for label_row in read_rows(data_dir, "labels")
        if rows[label_row["doc_id"]].held_out
    ]
    recalls = [
        np.mean(
            [
                rows[row["doc_id"]].predicted == class_id
                for row in held_out
                if row[label] == class_id
            ]
        )
        for class_id in (0, 1)
    ]
    assert np.mean(recalls) >= least


def test_held_out_languages_are_identified(result, data_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }
    rows = result[plans.identified_languages].collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 3 == 1 for i in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )


def test_collocations_match_reference(result, data_dir):
    counts = reference_counts(
        [(row["lang"], row["text"]) for row in read_rows(data_dir, "documents")], 100
    )
    expected = reference_collocations(counts, limit=2_000)
    assert expected
    assert_same_rows(result[plans.leading_collocations], expected)


def test_pipeline_mixes_and_encodes_filtered_documents(result, ids):
    score_dfs = result[plans.toxicity_scores], result[plans.quality_scores]
    toxic_ids, high_quality_ids = (
        {row.doc_id for row in df.filter("predicted = 1").collect()} for df in score_dfs
    )
    fingerprints = dict(
        result[plans.simhash_near_duplicates].select("doc_id", "fingerprint").collect()
    )
    rows = (
        result[corpus_pipeline.run].select("doc_id", "ids", "training_step").collect()
    )
    assert sorted(row.training_step for row in rows) == list(range(len(rows)))
    doc_counts = Counter(row.doc_id for row in rows)
    assert (
        set(doc_counts) < high_quality_ids - toxic_ids
        and len(doc_counts) > len(high_quality_ids) / 2
        and 1 < max(doc_counts.values()) <= 3
    )
    assert len({fingerprints[doc_id] for doc_id in doc_counts}) == len(doc_counts)
    assert all(row.ids == ids[row.doc_id] for row in rows)


def test_empty_tables_return_empty_results_with_same_schema(
    spark, data_dir, tmp_path, result
):
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    empty = PlanResults(spark, str(tmp_path), *PLANS)
    assert [(empty[plan].dtypes, empty[plan].count()) for plan in PLANS] == [
        (result[plan].dtypes, 0) for plan in PLANS
    ]


def test_stages_handle_edge_cases_without_leaking_held_out_labels(
    spark, tmp_path, library
):
    rng = random.Random(0)
    rows = corpus.generate_labelled_documents(500, seed=5)
    labelled_df = spark.createDataFrame(
        rows, "doc_id long, text string, quality int, toxic int"
    ).coalesce(1)
    labelled_df.select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    # Flip the held-out labels so that any leakage into training would corrupt the model.
    held_out = {"quality": "% 5 = 0", "toxic": "% 3 = 1"}
    flipped_labels = (
        f"if(crc32(string(doc_id)) {rule}, 1 - {label}, {label}) AS {label}"
        for label, rule in held_out.items()
    )
    labelled_df.selectExpr("doc_id", *flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    clean = [(i, corpus.prose(rng, 80), (None, "a", "b")[i % 3]) for i in range(1, 30)]
    clean.append((None, corpus.prose(rng, 3_000), "a"))
    blank = [(40, None, None), (41, "", "a")]
    duplicates = [clean[0], (42, clean[1][1].replace(" ", "  "), "b")]
    abusive = (43, f"{corpus.prose(rng, 50_000)} {corpus.abusive(rng, 20)}", "a")
    junk = (44, corpus.junk(rng, 90), "a")
    docs = spark.createDataFrame(
        [*clean, *blank, *duplicates, abusive, junk], corpus.DOCUMENTS_SCHEMA
    )
    docs, stage_outputs = corpus.with_clashing_columns(docs), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source", *corpus.CLASHING_COLUMNS]
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(Counter(row[:3] for row in docs.collect() if row.text))
    assert stage_outputs[:3] == [
        Counter([*clean, *duplicates, junk]),
        Counter([*clean, *duplicates]),
        Counter(clean),
    ]
    assert (
        set(stage_outputs[3]) <= set(clean)
        and stage_outputs[4] == stage_outputs[3] != stage_outputs[2]
        and corpus.clashing_values(docs) == {"mine"}
    )
    assert all(
        row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        for row in docs.collect()
    )


def test_pipeline_deletes_intermediate_tables(spark, data_dir, monkeypatch):
    files = []

    def stub_stage(spark, docs, sf_dir):
        intermediate_df = materialize(docs.select("doc_id"))
        files.extend([*docs.inputFiles(), *intermediate_df.inputFiles()])
        return intermediate_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stub_stage), ("second", stub_stage)]
    )
    assert corpus_pipeline.run(spark, data_dir).count() == len(
        read_rows(data_dir, "documents")
    )
    assert [Path(file).name for file in files if Location(spark, file).exists()] == [
        "documents.parquet"
    ]

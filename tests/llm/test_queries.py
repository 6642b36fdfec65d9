"""End-to-end tests for the queries and pipeline against reference SQL, brute force and held-out labels."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from hazecast.llm import queries
from hazecast.llm.byte_bpe import read_ranks
from hazecast.llm.plain_sql import plain_sql
from hazecast.llm.tasks import read_tokenizer_file
from tests.compare import assert_matches_sql
from tests.llm.test_byte_bpe import make_reference_encoding
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality import measures
from tests.llm.test_simhash import brute_force_components, fingerprint
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, with_clashes


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return (
        pd.read_parquet(f"{corpus}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
        .to_dict()
    )


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.quality_verdicts, queries.url_verdicts],
)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus), corpus, plain_sql(query.__name__))


def test_packing_matches_reference_ids_and_is_near_optimal(spark, corpus, texts):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.PACKING_VOCABULARY))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    packed_df = queries.packed_documents(spark, corpus).toPandas()
    assert sorted(
        packed_df[["doc_id", "start", "ids_crc32"]].values.tolist()
    ) == sorted(
        [doc_id, start, zlib.crc32(pack_token_ids(token_ids[start : start + 4096]))]
        for doc_id, token_ids in ids_by_doc.items()
        for start in range(0, len(token_ids), 4096)
    )
    assert_gapless(packed_df, 4096)
    assert packed_df.sequence_id.nunique() <= -(-packed_df.length.sum() // 4096) + 1


def test_digests_and_token_counts_match_reference_tokenizers(spark, corpus, texts):
    encoding = make_reference_encoding(read_ranks(queries.RANK_FILE))
    sp_processor = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.COUNTING_MODEL)
    )
    digests = {
        row.doc_id: row[1:] for row in queries.byte_bpe_digests(spark, corpus).collect()
    }
    counts = {
        row.doc_id: row[1:]
        for row in queries.document_token_counts(spark, corpus).collect()
    }
    for doc_id, text in texts.items():
        ids, num_tokens = encoding.encode_ordinary(text), len(sp_processor.encode(text))
        hashes = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        assert digests[doc_id] == (len(ids), *hashes)
        assert counts[doc_id] == (len(text.encode()), num_tokens, num_tokens > 4096)


def test_simhash_components_match_brute_force(spark, corpus, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints, 2).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_components(spark, corpus).collect())
    ) == sorted(expected)


def test_shards_are_balanced_and_colocate_duplicates(spark, corpus, texts):
    shards_df = queries.document_shards(spark, corpus).toPandas()
    assert dict(zip(shards_df.doc_id, shards_df.text_crc32)) == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert shards_df.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [shards_df["size"].sum() / 8] * 8, rel=0.03
    )
    assert shards_df.groupby("text_crc32").shard.nunique().max() == 1


def test_toxicity_accuracy_on_held_out_labels(spark, data_dir):
    scores_df = (
        queries.toxicity_scores(spark, str(data_dir / "sf0.1"))
        .where("held_out")
        .drop("evidence")
        .toPandas()
    )
    eval_df = scores_df.merge(pd.read_parquet(data_dir / "sf0.1" / "labels.parquet"))
    assert eval_df[eval_df.toxic == 1].predicted.mean() > 0.9
    assert eval_df[eval_df.toxic == 0].predicted.mean() < 0.01
    assert ((eval_df.score - eval_df.toxic) ** 2).mean() < 0.015


def test_pipeline_packs_exactly_the_documents_that_pass_filters(spark, corpus, texts):
    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, corpus)
        .where("predicted = 1")
        .collect()
    }
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in texts.items()
        if doc_id not in toxic_ids and not measures(text)[-1]
    }
    packed_df = corpus_pipeline.run(spark, corpus).toPandas()
    assert set(packed_df.doc_id) == set(
        brute_force_components(fingerprints, 2).values()
    )
    assert_gapless(packed_df, 4096)


@pytest.mark.parametrize("odd_texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_rows(spark, data_dir, odd_texts):
    docs_df = with_clashes(make_documents(spark, odd_texts, source=None))
    docs_df = docs_df.union(docs_df).union(docs_df.replace(4, None, "doc_id"))
    results = [
        stage(spark, docs_df, str(data_dir / "sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.columns for result in results[:-1]] == [docs_df.columns] * 3
    assert [result.count() > 0 for result in results] == [bool(odd_texts)] * 4

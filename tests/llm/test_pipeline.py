"""Test the five-stage pipeline end to end, and every job on empty tables."""

from collections import defaultdict
from random import Random

import pytest

import corpus_pipeline
from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs
from reelfit.llm.__main__ import main
from reelfit.llm.jobs import WORD_BPE
from reelfit.llm.secret_scan import REDACTION_PLACEHOLDER
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    library_ids,
    generate_text,
    unpack_token_ids,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name, schema in TABLE_SCHEMAS.items():
        create_small_df(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = Random(11)
    clean_texts = {
        doc_id: generate_text(rng, rng.randint(100, 900))
        for doc_id in [*range(60), None]
    }
    clean_texts[60] = generate_text(rng, 20_000)
    # The password is a fake test value.
    secret_template = (
        f"{generate_text(rng, 100)} password={{}} {generate_text(rng, 100)}"
    )
    rows = [
        *clean_texts.items(),
        (61, secret_template.format("9f3b2c71e8")),
        *[
            (70, None),
            (71, ""),
            (72, "buy it now " * 50),
            (73, generate_text(rng, 99).replace(" ", "$$ ")),
        ],
        *[
            (0, clean_texts[0]),
            (80, clean_texts[1]),
            (81, clean_texts[2].replace(" ", "\t")),
        ],
        *[(90, f"{clean_texts[3]} one more"), (91, clean_texts[4].lower())],
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokens_by_document = defaultdict(tuple)
    pipeline_dirs = (str(tmp_path), str(tmp_path / "output"))
    corpus_pipeline.run(spark, *pipeline_dirs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    for segment in (
        corpus_pipeline.run(spark, *pipeline_dirs).orderBy("start").collect()
    ):
        tokens_by_document[segment.doc_id] += unpack_token_ids(segment.ids)
    expected = clean_texts | {61: secret_template.format(REDACTION_PLACEHOLDER)}
    assert tokens_by_document == {
        doc_id: (*library_ids(WORD_BPE, text), 2) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.exact_dedup, "doc_id keep_id group_size kept text_sha256"),
        (
            jobs.quality_rules,
            "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
        ),
        (jobs.bpe_round_trip, "doc_id n_tokens ids_sha256 decoded_sha256"),
        (jobs.token_counts, "doc_id n_bytes n_tokens over_limit"),
        (
            jobs.chat_windows,
            "conv_id first_turn n_turns n_repeated n_tokens over_budget text",
        ),
        (jobs.chat_round_trip, "conv_id n_turns turns_sha256 loss_chars loss_sha256"),
        (jobs.token_shards, "doc_id start n_tokens ids_crc32"),
        (jobs.toxicity_scores, "doc_id held_out score predicted"),
        (jobs.near_dedup, "doc_id n_shingles component_id kept"),
        (
            jobs.packed_sequences,
            "doc_id start length ids_crc32 doc_tokens sequence_id offset",
        ),
        (jobs.secret_findings, "doc_id n_candidates n_secrets secrets redacted_text"),
        (
            corpus_pipeline.run,
            "doc_id start length ids_crc32 doc_tokens sequence_id offset",
        ),
    ],
)
def test_empty_input_returns_empty_result_with_expected_columns(
    spark, no_corpus, job, columns
):
    result_df = job(spark, no_corpus)
    leading_columns = columns.split()
    assert (
        result_df.collect() == []
        and result_df.columns[: len(leading_columns)] == leading_columns
    )


def test_cli_forwards_supported_options_and_rejects_others(spark, no_corpus, tmp_path):
    arguments = [
        no_corpus,
        str(tmp_path / "result"),
        "--shard-dir",
        str(tmp_path / "shards"),
    ]
    with pytest.raises(SystemExit):
        main(["exact_dedup", *arguments])
    main(["token_shards", *arguments])
    assert {path.name for path in tmp_path.iterdir()} == {"result", "shards"}

"""Test secret detection and redaction. All credentials in this file are fake test values."""

import os
import re
from pathlib import Path
from random import Random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs
from reelfit.llm.corpus import read_corpus
from reelfit.llm.secret_candidates import candidate_features
from reelfit.llm.secret_examples import FINDINGS_SCHEMA, generate_synthetic_findings
from reelfit.llm.secret_scan import (
    REDACTION_PLACEHOLDER,
    SecretForest,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_test_data_dir

HEX_TOKEN = Random(9).randbytes(20).hex()
PEM = "-----{} RSA PRIVATE KEY-----"
PGP = "-----{} PGP PRIVATE KEY BLOCK-----"

SECRETS = [
    ('token = "{}"', HEX_TOKEN),
    ("🎬 then password={} and so on", "k3v9q1zx7m"),
    ("environment: DB_PASSWORD={}", "k3v9q1zx7m"),
    ("https://example.com/list?page=1&token={}&lang=en", HEX_TOKEN[:12]),
    ("link: example.com/list?api_key={}.", HEX_TOKEN[:12]),
    ("login with {} today", "AKIA" + HEX_TOKEN[:16].upper()),
    ("see {}.", "ghp_" + "Zq7Lm2Xv9Kd4Rt8Bn3Wc6Hy1Fp5Js0Ga2Ue7"),
    ("postgres://app:{}@db.example.com/main", "Tq8v2LmZ4x"),
    ("AWS_SECRET_ACCESS_KEY={}", "q7Lm2/Xv9Kd4Rt8Bn3+Wc6Hy1Fp5Js0Ga2Ue7Zi4"),
    (
        "my key:\n{}\nthanks",
        f"{PEM.format('BEGIN')}\nQ7Lm2Xv9Kd4R\n{HEX_TOKEN}\n{PEM.format('END')}",
    ),
    ('password = "{}" next', "k3v9q1,zx7mQp4L"),
    ("password = '{}'", "k3v9q1;zx7m\\'Qp 4L"),
    ("Server=db;Password={};Timeout=30", "k3v9q1,zx7mQp4L"),
    ("password =  {}", "k3v9q1zx7mQp4L"),
    ("password:\t{}", "k3v9q1zx7mQp4L"),
    ("'password' => '{}',", "k3v9q1zx7mQp4L"),
    ("password => {}", "k3v9q1zx7mQp4L"),
    ("<user>me</user><password>{}</password>", "k3v9q1zx7mQp4L"),
    ("mysql --password {} --host db", "k3v9q1zx7mQp4L"),
    ('passphrase = "{}"', "purple otter juggles quietly"),
    ("pwd={}", "x7Q2z"),
    (
        "{}\nthanks",
        f"{PGP.format('BEGIN')}\nVersion: 2\n\nQ7Lm{HEX_TOKEN}\n=Xv9K\n{PGP.format('END')}",
    ),
    (
        "{}\nand there the paste ended",
        f"{PEM.format('BEGIN')}\nQ7Lm2Xv9Kd4R{HEX_TOKEN}\nQ7Lm2==",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN}",
    f'sha1 = "{HEX_TOKEN}"',
    "request_id: 3f2b8c1e-7a4d-4e9b-b6c5-0d1e2f3a4b5c",
    'api_key = "your_api_key_here"',
    "password = ${DATABASE_PASSWORD}",
    "token = xxxxxxxxxxxxxxxxxxxxxxxx",
    "call createDefaultResponseHandler first",
    "order 4929381756203948 has shipped",
    "Note: something happened",
    "https://example.com/list?filter=default&token=YOUR_TOKEN_HERE",
    "sorted(names, key=str.lower)",
    "token = lexer.advance()",
    "connect(user, password=None)",
]


@pytest.fixture(scope="module")
def forest(spark) -> SecretForest:
    return SecretForest.fit(generate_synthetic_findings(spark))


def test_job_redacts_only_secrets_without_udfs_or_shuffles(spark, capsys):
    data_dir = get_test_data_dir("sf0.01")
    secret_pattern = (
        r'(?i)(?<=token = ")[0-9a-f]{40}|AKIA[A-Z0-9]{16}|(?<=password=)\S+'
    )
    findings_df = jobs.secret_findings(spark, data_dir)
    rows = findings_df.join(read_corpus(spark, data_dir), "doc_id").collect()
    assert sum(row.n_secrets for row in rows) > 10
    for row in rows:
        assert (row.redacted_text, row.n_secrets) == re.subn(
            secret_pattern, REDACTION_PLACEHOLDER, row.text
        )
    findings_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_locates_secrets_and_filters_false_positives(spark, forest):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    scans = sorted(scan_secrets(documents(spark, enumerate(texts)), forest).collect())
    assert all(scan.n_candidates for scan in scans)
    detected_secrets = [
        [text[s.start : s.start + s.length] for s in r.secrets]
        for text, r in zip(texts, scans)
    ]
    assert detected_secrets == [[value] for _, value in SECRETS] + [[]] * len(
        NON_SECRETS
    )


def test_redacts_long_texts_fully_and_preserves_edge_case_rows(spark, forest):
    template = generate_text(Random(10), 50_000) + "\nsecret: {0} and commit {1}" * 500
    docs_df = documents(
        spark, [*make_edge_case_rows(), (-1, template.format(HEX_TOKEN, HEX_TOKEN))]
    )
    redacted_df = redact_secrets(docs_df, forest, path="source")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *make_edge_case_rows(),
        (-1, template.format(REDACTION_PLACEHOLDER, HEX_TOKEN)),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)


def test_very_long_value_yields_single_candidate(spark, forest):
    texts = [f"data={fragment * 30_000}z..." for fragment in ("a🎬", "a&b", "a..")]
    scans = scan_secrets(documents(spark, enumerate(texts)), forest).collect()
    assert [scan.n_candidates for scan in scans] == [1, 1, 1]


def test_accuracy_on_held_out_findings(spark, forest):
    docs_df = generate_synthetic_findings(spark, 1000, seed=1).selectExpr(
        "is_secret AS doc_id", "concat(before, value, after) AS text", "path"
    )
    predictions_df = scan_secrets(docs_df, forest, "path").selectExpr(
        "doc_id", "sign(n_secrets) AS found"
    )
    detection_rates = dict(predictions_df.groupBy("doc_id").avg("found").collect())
    assert detection_rates[1] > 0.97 and detection_rates[0] < 0.03


def test_few_false_positives_on_source_code_without_secrets(spark, forest):
    source_files = sorted(Path(os.__file__).parent.glob("*.py"))
    docs_df = documents(
        spark, [(1, path.read_text(), "en", path.name) for path in source_files]
    )
    findings_df = scan_secrets(docs_df, forest, "source")
    n_candidates, n_secrets = findings_df.selectExpr(
        "sum(n_candidates)", "sum(n_secrets)"
    ).first()
    assert n_candidates > 10_000 and n_secrets <= 5


def test_probability_expression_matches_mllib(spark, monkeypatch):
    fitted_models = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(estimator, train_df):
        fitted_models.append(original_fit(estimator, train_df))
        return fitted_models[0]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    forest = SecretForest.fit(
        generate_synthetic_findings(spark, 600), n_trees=7, depth=5
    )
    features = candidate_features(*map(F.col, ("value", "before", "after", "path")))
    holdout_df = generate_synthetic_findings(spark, 300, seed=2).select(
        array_to_vector(features).alias("features"),
        forest.probability(features).alias("own"),
    )
    rows = fitted_models[0].transform(holdout_df).collect()
    assert [row.own for row in rows] == pytest.approx(
        [row.probability[1] for row in rows]
    )


def test_forest_learns_from_file_paths_of_labelled_findings(spark):
    labelled_rows = [
        (HEX_TOKEN, "key=", None, path, path == ".env")
        for path in (".env", "tests/a.py")
    ] * 20
    invalid_rows = [(None, "", "", "", True), (HEX_TOKEN, "", "", "", None)]
    forest = SecretForest.fit(
        create_small_df(spark, labelled_rows + invalid_rows, FINDINGS_SCHEMA), n_trees=1
    )
    docs_df = documents(
        spark,
        [
            (1, f"key={HEX_TOKEN}", "en", "conf/db"),
            (2, f"key={HEX_TOKEN}", "en", "mocks/b"),
        ],
    )
    assert_same_rows(
        [row[:3] for row in scan_secrets(docs_df, forest, "source").collect()],
        [(1, 1, 1), (2, 1, 0)],
    )


@pytest.mark.parametrize("findings", [[], [(HEX_TOKEN, "", "", "", True)]])
def test_training_requires_both_classes(spark, findings):
    with pytest.raises(ValueError, match="both"):
        SecretForest.fit(create_small_df(spark, findings, FINDINGS_SCHEMA))

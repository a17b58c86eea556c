import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from podium import cli
from podium.catalog import get_module_jobs
from podium.llm import jobs
from podium.llm.tables import SCHEMAS
from podium.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_TEXTS = [generate_prose(i, 60 + 7 * i) for i in range(40)]
JUNK_TEXTS = [" | ".join(generate_prose(100 + i, 80).split()) for i in range(12)]
LONG_TEXT = generate_prose("long", 20_000)
# A fake credential for testing redaction.
TEXT_WITH_SECRET = generate_prose("leak", 90) + " password=hunter2222"
CONFLICTING_COLUMNS = ["row", "kept", "size", "row.text"]
TEXTS = [
    *CLEAN_TEXTS,
    LONG_TEXT,
    TEXT_WITH_SECRET,
    *JUNK_TEXTS,
    CLEAN_TEXTS[3],
    f"{LONG_TEXT} Appended.",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


def test_each_stage_processes_previous_stage_output(spark, tmp_path, word_tokenizer):
    labels = [
        (doc_id, int(text in CLEAN_TEXTS))
        for doc_id, text in enumerate(TEXTS)
        if doc_id % 2 and text in CLEAN_TEXTS + JUNK_TEXTS
    ]
    corpus_dir = write_corpus(tmp_path, labels=labels)
    rows = documents(TEXTS)
    rows += [rows[0], {"text": generate_prose("no id", 70)}]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), *CONFLICTING_COLUMNS
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == [
            *table(spark, "documents", []).columns,
            *CONFLICTING_COLUMNS,
        ]
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())

    filtered, deduplicated, redacted, mixed = (
        Counter(row.text for row in result) for result in results[:-1]
    )
    assert deduplicated == Counter(
        [*CLEAN_TEXTS, LONG_TEXT, TEXT_WITH_SECRET, generate_prose("no id", 70)]
    )
    assert filtered == deduplicated + Counter(
        [CLEAN_TEXTS[0], CLEAN_TEXTS[3], f"{LONG_TEXT} Appended."]
    )
    assert redacted == Counter(
        text.replace("hunter2222", "[REDACTED]") for text in deduplicated
    )
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 2
    encoded = Counter(tuple(row.token_ids) for row in results[-1])
    assert encoded == {
        tuple(word_tokenizer.encode(text).ids): count for text, count in mixed.items()
    }


@pytest.mark.parametrize("job", [corpus_pipeline.run, *get_module_jobs(jobs).values()])
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [jobs.source_mix, jobs.secret_spans, jobs.license_labels, jobs.reply_ordered_chats],
)
def test_native_job_plans_have_no_python_udfs_or_broadcasts(
    spark, small_dir, configure, capsys, monkeypatch, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: df.explain() or original_init(writer, df),
    )

    job(spark, small_dir).explain()

    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|InArrow|InPandas|Broadcast|Cartesian|ExistingRDD", plans
    )


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    args = [
        "quality_verdicts",
        small_dir,
        "--min-score",
        "1.1",
        "--save",
        f"{tmp_path}/verdicts",
    ]

    assert cli.main(args, get_module_jobs(jobs)) == 0
    assert {
        row.kept for row in spark.read.parquet(f"{tmp_path}/verdicts").collect()
    } == {False}

"""The toxic phrases and credentials in this file are synthetic test data."""

import numpy as np

import corpus_pipeline
from ledgertide.llm import queries
from ledgertide.plans.staging import stage
from tests.builders import values
from tests.llm.corpus import (
    make_documents_df,
    load_reference_encoder,
    generate_text,
    save,
)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(300, doc_id) for doc_id in range(100)}
    toxic_texts = {
        n: f"{generate_text(80, n)} you stupid idiot, pathetic scum"
        for n in range(100, 115)
    }
    benchmark_item = generate_text(30, 999)
    texts = {
        **clean_texts,
        **toxic_texts,
        200: clean_texts[1],
        201: clean_texts[2].replace(" ", "\n"),
        202: f"{generate_text(100, 202)} {benchmark_item} {generate_text(100, 203)}",
        204: f"{generate_text(50, 204)} password=hunter22",
    }
    label_rows = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(0, 115, 2)]
    data_dir = save(
        tmp_path,
        documents=make_documents_df(spark, list(texts.items())),
        labels=spark.createDataFrame(label_rows, "doc_id long, toxic int").coalesce(1),
        benchmark=spark.createDataFrame(
            [(1, benchmark_item)], "item_id long, text string"
        ).coalesce(1),
    )
    chunks = values(corpus_pipeline.run_pipeline(spark, data_dir), "doc_id", "ids")

    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    expected = {**clean_texts, 204: f"{generate_text(50, 204)} password=[REDACTED]"}
    assert sorted(
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in chunks
    ) == [(doc_id, [*encode(text), 1]) for doc_id, text in expected.items()]


def test_near_duplicate_removal_avoids_broadcast_joins(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    texts = [
        generate_text(2000, 1),
        f"{generate_text(2000, 1)} more",
        generate_text(50, 2),
        generate_text(50, 2),
    ]
    data_dir = save(
        tmp_path, documents=make_documents_df(spark, list(enumerate(texts)))
    )
    deduplicated = corpus_pipeline.drop_near_copies(
        spark, queries.read_table(spark, data_dir), data_dir
    )
    assert sorted(values(stage(deduplicated), "doc_id")) == [0, 2]
    assert any("Join" in plan for plan in written_plans)
    assert not any("BroadcastExchange" in plan for plan in written_plans)


def test_redaction_updates_character_count(spark):
    docs = make_documents_df(
        spark, [(1, "token: abcdef"), (2, "nothing here"), (3, None)]
    )
    redacted = corpus_pipeline.redact_secrets(spark, docs, "").orderBy("doc_id")
    expected = [("token: [REDACTED]", 17), ("nothing here", 12), (None, None)]
    assert values(redacted, "text", "n_chars") == expected

"""The pipeline's stages on odd, empty and ordinary tables."""

from __future__ import annotations

import os

import corpus_pipeline
from basketlake.llm.near_duplicates import near_duplicate_classes
from basketlake.session import lake_root
from tests.llm.conftest import prose


def tables(spark, documents, folder):
    labels = [(i, i % 2, 0) for i in range(10, 40)]
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_bad_copied_and_leaked_documents(spark, documents_of, odd_texts, scratch_dir):
    good = {i: prose(i, 120) for i in range(11, 40, 2)}
    texts = odd_texts + list(good.items()) + [(i, "$$ ## " * 60 + str(i)) for i in range(10, 40, 2)]
    texts += [(50, good[11]), (51, prose(70, 60) + " " + prose(500, 30) + " " + prose(71, 60)), (52, prose(80, 120) + " mail a@b.org")]
    documents, folder = documents_of(texts), tables(spark, documents_of(texts), scratch_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, folder)
        assert documents.columns == documents_of([]).columns, name
    kept = {r.doc_id: r.text for r in documents.collect()}
    assert {i for i in kept if i in good or i == 50} | {11} >= set(good) and len({11, 50} & set(kept)) == 1
    assert 51 not in kept and not any(i in kept for i in range(10, 40, 2)) and kept[52].endswith("mail <EMAIL>")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept)


def test_no_documents(spark, documents_of, scratch_dir):
    assert corpus_pipeline.run(spark, tables(spark, documents_of([]), scratch_dir)).collect() == []


def written_tables(spark):
    """Folders under the lake root that hold a finished table."""
    return {folder for folder, _, files in os.walk(lake_root(spark)) if "_SUCCESS" in files}


def test_working_tables_go_when_they_are_no_longer_needed(spark, documents_of, scratch_dir):
    documents = documents_of([(1, prose(1, 60)), (2, prose(1, 60) + " more"), (3, prose(3, 60))])
    before = written_tables(spark)
    classes = near_duplicate_classes(documents)
    assert {os.path.basename(f) for f in written_tables(spark) - before} == {"signatures", "named"}
    assert {(r.doc_id, r.class_id) for r in classes.collect()} == {(1, 1), (2, 1), (3, 3)}
    before = written_tables(spark)
    packed = corpus_pipeline.run(spark, tables(spark, documents, scratch_dir))
    assert {os.path.basename(f) for f in written_tables(spark) - before} == {"packing"}
    packed.collect()

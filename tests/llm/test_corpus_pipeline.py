import corpus_pipeline
from loomix.llm.jobs import tokenizer_model
from loomix.llm.unigram_pieces import decode_ids
from tests.llm.rows import documents, frame


def test_every_stage_keeps_the_columns_and_clean_documents(spark, tmp_path):
    docs = frame(spark, documents())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    names, left = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == names, name
    clean = {r.doc_id for r in left.collect()}
    assert {doc_id for doc_id, _ in documents()[1:4]} <= clean
    copy = next(doc_id for doc_id, text in documents()[1:] if text == documents()[0][1])
    assert copy not in clean


def test_the_whole_run_gives_ids_that_decode(spark, tmp_path):
    frame(spark, documents()).write.parquet(str(tmp_path / "documents.parquet"))
    ids = corpus_pipeline.run(spark, str(tmp_path))
    texts = [r.text for r in decode_ids(ids, tokenizer_model()).collect()]
    assert len(texts) > 40 and all(texts)


def test_no_documents_repeated_rows_and_clashing_names(spark, tmp_path):
    docs = frame(spark, documents()[:12] + documents()[:3] + documents()[:3]).selectExpr("*", "doc_id AS _key", "text AS component")
    for table in (docs, docs.limit(0)):
        left = table
        for name, stage in corpus_pipeline.STAGES[:4]:
            left = stage(spark, left, str(tmp_path)).checkpoint()
            assert left.columns == docs.columns, name
        ids = {r.doc_id for r in left.collect()}
        assert all(r._key == r.doc_id for r in left.collect()) and bool(ids) == (table is docs)

from pyspark.sql import functions as F

import corpus_pipeline
from shoal.sources.tables import read_table


def test_stages_on_irregular_tables(spark, odd_root):
    docs = read_table(spark, odd_root, "documents")
    out = corpus_pipeline.run(spark, odd_root)
    assert out.columns == [*docs.columns, "n_tokens", "posterior", "rate"]
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    given = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept < given and len(kept) > 0.5 * len(given)
    assert out.where("text RLIKE 'token = \"[0-9a-f]{40}\"'").isEmpty()


def test_rows_are_judged_by_their_own_text(spark, small_root):
    """A good text stays whatever other rows have its doc_id, and a leaking one goes without a doc_id."""
    docs = read_table(spark, small_root, "documents")
    item = read_table(spark, small_root, "benchmark").where("text IS NOT NULL").first().text
    good = docs.orderBy("doc_id").where("n_chars > 2000").limit(3).collect()
    row = lambda doc_id, text: (doc_id, text, "en", "web", len(text))
    added = spark.createDataFrame([row(good[0].doc_id, "too short"), row(good[1].doc_id, f"{good[2].text} {item}"),
                                   row(None, f"{good[0].text} {item}")], docs.schema)
    stages = dict(corpus_pipeline.STAGES)
    both = docs.unionByName(added)
    texts = {r.text for r in stages["quality rules"](spark, both, small_root).collect()}
    before = {r.text for r in stages["quality rules"](spark, docs, small_root).collect()}
    assert "too short" not in texts and (good[0].text in texts) == (good[0].text in before)
    clean = stages["benchmark decontamination"](spark, both, small_root)
    assert clean.where(F.col("text").endswith(item)).isEmpty()
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in stages["benchmark decontamination"](spark, docs, small_root).collect()}


def test_empty_table(spark, small_root):
    docs = read_table(spark, small_root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_root)
        assert docs.isEmpty()

"""The stages of the document pipeline on small made-up rows."""

import corpus_pipeline as pipeline

TEXT = "some words of a plain text that goes on for a while and then it ends here now"


def test_stages(spark, tmp_path):
    rows = [(5, TEXT, "en", "a", 0), (3, TEXT.upper(), None, "a", 0), (3, TEXT.upper(), None, "a", 0), (7, "123 !", "en", None, 0), (8, None, "en", "b", 0),
            (9, "other words, write to jo@mail.example.org if you like to read some more of them", "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        seen.append(sorted((r.doc_id, r.text) for r in docs.collect()))
    assert [i for i, _ in seen[0]] == [3, 3, 5, 9] and [i for i, _ in seen[1]] == [3, 9]
    assert seen[2][1][1] == "other words, write to <email> if you like to read some more of them"
    assert {i for i, _ in seen[3]} == {3, 9} and len(seen[3]) > 2
    out = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {3, 9} and all(len(r.ids) == 4 * r.length for r in out)

"""Stages of the corpus pipeline on documents with null and repeated ids, and columns the stages use themselves."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, fingerprint int, hit_text string, toxicity_score int, row_key int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), 1, "x", 2, 3) for i, t in rows], SCHEMA)


def words(prefix, n=60):
    return " ".join(f"{prefix}{i}" for i in range(n))


def test_one_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, words("a")), (1, words("b")), (1, words("a")), (2, words("a")), (None, words("c")), (None, words("c")),
            (None, words("b")), (3, None), (4, ""), (5, words("d"))]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text or "") for r in kept.collect()))
    assert got == sorted([(1, words("a")), (1, words("b")), (0, words("c")), (3, ""), (5, words("d"))])
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0


def test_only_the_row_with_the_passage_goes(spark, tmp_path):
    spark.createDataFrame([("q1", words("quiz", 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"before {words('quiz', 12)} after"
    docs = documents(spark, [(1, leak), (1, words("a")), (None, leak), (None, words("b")), (2, None), (3, leak)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, words("b")), (1, words("a")), (2, "")]


def test_toxic_documents_go(spark, tmp_path):
    rows = [(i, f"{'vile ' if i % 2 else 'kind '}{words('w', i % 7)}") for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [*rows, (None, "kind words"), (900, None)])
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.toxicity_score for r in kept.collect()} == {2}
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i in range(200) if i % 2 == 0} <= ids and None in ids and not any(i in ids for i in range(1, 200, 2))


def test_personal_data_is_masked_and_other_columns_stay(spark):
    # Made-up addresses.
    rows = [(i, f"write to ana{i}@example.org now", 5, "mine", 7) for i in range(20)] + [(None, None, 0, "mine", 7), (30, "", 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, personal_data string, masked int")
    got = corpus_pipeline.mask_personal(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(i, "write to <email> now", 20, "mine", 7) for i in range(20)] + [(None, None, None, "mine", 7), (30, "", 0, None, None)], key=str)


def test_packed_pieces_fill_one_sequence(spark):
    docs = documents(spark, [(i, "few words") for i in range(20)] + [(None, None)])
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert len(packed) == 21 and len({r.sequence_id for r in packed}) == 1

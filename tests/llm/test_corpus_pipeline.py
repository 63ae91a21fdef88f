"""The stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def documents(spark, rows):
    made = [(i, text, "en", "web", len(text or "")) for i, text in rows]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long")


def numbered(changed=(), n=100):
    return " ".join(f"other{i}" if i in changed else f"word{i}" for i in range(n))


def test_near_duplicates_share_most_five_word_sequences(spark):
    # of 96 five-word sequences, two changed words leave 86 of 106 in common, and three leave 81 of 111
    docs = documents(spark, [(1, numbered()), (2, numbered({30, 60})), (3, numbered({20, 50, 80}))])
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_near_duplicates_of_rows_that_share_an_id_or_have_none(spark):
    one, two, three, four = (numbered(range(k, 100, 4)) for k in range(4))
    rows = [(7, one), (7, one), (7, two), (None, three), (None, three), (None, four), (9, two), (3, one)]
    left = corpus_pipeline.near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(3, one), (7, two), (0, three), (0, four)])


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    same, own = "A line that two of these texts have.", "A line that stands in one text alone."
    docs = documents(spark, [(1, same), (2, f"{same}\n{own}"), (2, f"{own[::-1]}\n{same}"), (None, own), (None, None), (5, "")])
    left = corpus_pipeline.line_dedup(spark, docs.coalesce(1), "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.n_chars or 0) for r in left.collect()) == [
        (0, "", 0), (1, same, len(same)), (2, own[::-1], len(own)), (2, own, len(own)), (5, "", 0)
    ]


def test_leaks_go_by_row(spark, tmp_path):
    item = numbered(range(0, 100, 3), 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(3, f"so {item} on"), (3, numbered()), (None, item), (None, None), (4, "")])
    left = corpus_pipeline.decontamination(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (3, numbered()), (4, "")]


def test_whole_run(spark, tmp_path):
    """Clean texts come out once, as they were; columns may have names that the stages use."""
    draw = random.Random(3)
    words = "the of and in to with for river stone light winter garden letter window people market old new small".split()
    clean = [" ".join(draw.choice(words) + draw.choice(["", "s", "ing", "ly"]) for _ in range(120)) + "." for _ in range(12)]
    item = " ".join(draw.choice(words) + str(draw.randint(0, 99)) for _ in range(40))
    texts = clean + [clean[0], clean[1] + " End", f"{clean[2][:300]} {item} {clean[3][:300]}", "too short", None]
    rows = [(i % 14 if i % 5 else None, t, "en", "web", len(t or ""), i, i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row_number long, line_owner long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = {r.text for r in corpus_pipeline.quality_rules(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), "").collect()}
    plain = lambda text: "".join(text.replace("</w>", "").split())
    assert len(good & set(clean)) > 8
    assert sorted(plain(r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(map(plain, good & set(clean)))

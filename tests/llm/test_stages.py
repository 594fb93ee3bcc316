import os

from cardsieve.llm import stages
from cardsieve.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "a", len(text or "")) for i, text, lang in rows], SCHEMA).repartition(3)


def test_one_row_of_each_near_duplicate_group(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[2]), (4, texts[3]), (None, texts[3]), (3, texts[2])]
    docs = documents(spark, [(*r, "en") for r in rows])
    out = stages.without_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in out.collect()) == list(zip(texts, (None, None, 3, 4)))


def test_texts_stay_when_no_language_is_known(spark):
    docs = documents(spark, [(1, "the cat", None), (2, "漢字", None), (3, "12 !", None), (4, None, None), (5, "", None)])
    out = stages.with_known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in out) == [(1, "the cat", None), (2, "漢字", None)]
    # Texts may be labelled as undetermined, which is then a language like others.
    docs = documents(spark, [(1, "the cat", "und"), (2, "12", "und")])
    assert [(r.doc_id, r.lang) for r in stages.with_known_language(spark, docs, "").collect()] == [(1, "und")]


def test_lines_go_by_row_even_if_ids_repeat(spark):
    line = "a line of more than five words that repeats"
    rows = [(1, f"{line}\nfirst"), (1, "only here in all the documents given\nsecond"), (None, f"third\n{line}"), (2, None), (3, "")]
    docs = documents(spark, [(*r, "en") for r in rows]).coalesce(1)
    out = stages.without_repeated_lines(spark, docs, "")
    assert out.columns == docs.columns
    texts = sorted((r.text for r in out.collect()), key=str)
    kept = "\n".join(t for t in texts if t)
    assert len(texts) == 5 and None in texts and kept.count(line) == 1
    assert all(word in kept for word in ("only here", "first", "second", "third"))


def test_stages_leave_no_tables_of_their_steps(spark):
    # Texts made up for this test: a long line that comes twice, once with another last word.
    line = " ".join(f"w{k}" for k in range(40))
    docs = documents(spark, [(1, f"{line}\nfirst", "en"), (2, f"{line} more\nsecond", "en"), (3, f"{line}\nthird", "en")])
    folder = f"{shared_dir(spark).removeprefix('file:')}/cardsieve"
    for stage, result in ((stages.without_repeated_lines, "repeated-lines"), (stages.without_near_duplicates, "near-duplicates")):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        assert stage(spark, docs, "").count()
        left = {name.rpartition("-")[0] for name in set(os.listdir(folder)) - before}
        assert left == {"numbered", result}


def test_null_texts_teach_no_language(spark):
    english, german = "the cat and the dog went to the house " * 9, "der Hund und die Katze gehen in das Haus " * 9
    rows = [(i, None, "de") for i in range(400)] + [(500, german, "de"), (501, english, "en"), (502, german, None), (503, english, None)]
    out = stages.with_known_language(spark, documents(spark, rows), "").collect()
    assert {r.doc_id: r.lang for r in out if r.doc_id > 501} == {502: "de", 503: "en"}


def test_the_whole_preparation(spark, sf_small):
    import corpus_pipeline

    docs = {r.doc_id for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    out = corpus_pipeline.run(spark, sf_small).collect()
    assert out and {r.doc_id for r in out} <= docs
    assert all(r.n_tokens > 0 and len(r.ids_sha256) == len(r.decoded_sha256) == 64 for r in out)

"""The stages of the corpus pipeline on odd tables made up for the test."""

import random

import pytest

import corpus_pipeline as P

# Names that the operators behind the stages use themselves.
CLASHING = ["slot", "first", "length", "unit", "shard", "score", "lang_pred", "passages", "span", "node", "n", "id"]


def _text(seed, n=40):
    return " ".join("".join(random.Random(seed * 997 + i).choices("abdegiklmnorstu", k=5)) for i in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "a question that nobody has ever asked in just these ten words")], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _docs(spark, rows, extra=CLASHING):
    schema = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", `{c}` string" for c in extra)
    return spark.createDataFrame([(*r, *[c.upper() for c in extra]) for r in rows], schema)


def _rows(texts, lang="en"):
    return [(i, t, lang, f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]


def test_stages_keep_columns_and_clean_rows(spark, tables, tmp_path):
    docs = _docs(spark, _rows([_text(i) for i in range(60)]))
    want = sorted(tuple(r) for r in docs.collect())
    for n, (_, stage) in enumerate(P.STAGES):
        path = str(tmp_path / str(n))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        own = [c for c in CLASHING if c not in ("shard", "slot")] if n == len(P.STAGES) - 1 else CLASHING
        keep = [0, 1, 2, 3, 4, *[5 + CLASHING.index(c) for c in own]]
        assert sorted(tuple(r[c] for c in ["doc_id", "text", "lang", "source", "n_chars", *own]) for r in docs.collect()) == [tuple(w[i] for i in keep) for w in want]
    assert {r.shard for r in docs.collect()} == set(range(8)) and docs.columns[-2:] == ["shard", "slot"]


def test_an_unlabelled_corpus_stays(spark, tables):
    docs = _docs(spark, _rows([_text(1), None, "", "12 !", "ção"], lang=None), [])
    assert sorted(r.doc_id for r in P.keep_known_languages(spark, docs, tables).collect()) == [0, 4]


def test_repeated_rows_and_copies_stay_once(spark, tables):
    rows = _rows([*[_text(i) for i in range(20)], _text(3), _text(4) + " more", None, None])
    none = [(None, _text(50), "en", "s", 1), (None, _text(51), "en", "s", 1), (None, _text(51), "en", "s", 1)]
    left = P.keep_one_of_each_group(spark, _docs(spark, rows + rows + none, []), tables).collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == [*range(20), 22, 23]
    assert sorted(r.text for r in left if r.doc_id is None) == sorted([_text(50), _text(51)])


def test_documents_are_not_shuffled_to_drop_a_few(spark, tables):
    docs = _docs(spark, _rows([_text(i % 2990, 6) for i in range(3000)]), [])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        left = P.keep_one_of_each_group(spark, docs, tables)
        assert left.count() == 2990
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_corpus(spark, tables):
    docs = _docs(spark, [])
    for _, stage in P.STAGES:
        assert stage(spark, docs, tables).count() == 0

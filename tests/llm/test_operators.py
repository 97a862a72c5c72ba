"""The corpus operators against plain Python versions, over small made-up
texts with absent, empty, very short, very long and repeated ones."""

import datetime
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm.batches import text_slices
from stratum.llm.decontamination import find_passages
from stratum.llm.language import identify_language, train_language_model
from stratum.llm.mixing import mix_sources
from stratum.llm.neardup import similar_groups
from stratum.llm.partenum import signatures
from stratum.llm.pseudonyms import FeistelPermutation, Pseudonymizer, pseudonymize
from stratum.llm.quality import judge_quality, measure_texts
from stratum.llm.repeats import drop_repeats
from stratum.llm.sharding import cut_units, shard_in_order, shard_texts
from stratum.llm.tokens import TokenTransducer, count_tokens
from stratum.llm.urls import Rule, judge_urls
from stratum.session import shared_dir

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "lm")]
ODD = [None, "", " \n\t", "One", "one ONE", "É é 42", "x" * 5000]


def _prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD]
    for seed in range(12):
        base = _prose(seed, 120 + 30 * seed).split()
        texts += [" ".join(base), " ".join(base)]
        for edits in (1, 2, 5, 12, 25):
            changed = list(base)
            for at in random.Random(seed * 100 + edits).sample(range(len(base)), edits):
                changed[at] = "new"
            texts.append(" ".join(changed))
    texts.append(_prose(99, 30_000))
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "n", i) for i, t in enumerate(texts)]
    # Columns named like those that operators add or use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string, n long").cache()


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(docs, size, percent):
    sets = {r.doc_id: _shingles(r.text, size) for r in docs.collect()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, "doc_id", "text", size, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets) - 12


def test_a_large_group_of_near_copies_is_connected(spark):
    """300 edits of one text, many of them too far apart to link directly,
    among texts that only share a line with it."""
    base, line = _prose(1, 100).split(), _prose(2, 12)
    texts = []
    for i in range(300):
        changed = list(base)
        for at in random.Random(i).sample(range(100), i % 4):
            changed[at] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [f"{line} {_prose(1000 + i, 60)}" for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, "a text of its own under a repeated id"), (0, texts[499])]
    sets = [(i, _shingles(t, 5)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = similar_groups(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    # The repeated ids join two groups for the plain version only.
    plain = {i: find(i) for i in range(500) if i not in (0, 7)}
    assert {r.id: r.component_id for r in got if r.id not in (0, 7)} == plain | {499: 0}
    assert 1 < sum(r == 0 for r in plain.values()) <= 300


def test_groups_of_long_texts_leave_little_on_disk(spark):
    def stored():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(shared_dir(spark)) for f in files)

    random.seed(5)
    rows = [(i, " ".join(str(random.getrandbits(20)) for _ in range(3000))) for i in range(300)]
    docs = spark.createDataFrame(rows, "id long, text string")
    before = stored()
    assert similar_groups(docs, "id", "text").filter("id = component_id").count() == 300
    assert stored() - before < 1_000_000


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(3)
    for size in (9, 10, 40, 300, 2000):
        for _ in range(40):
            own = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
            gone = size // 10
            first, second = signatures([own, own[gone:]], 90)
            assert np.intersect1d(first, second).size


def test_passages_equal_a_window_search(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(texts[9].split()[20:45]).upper()), (2, "é, É"), (3, None), (4, "..."), (None, texts[20][:200]), (1, "one-one")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    for r in find_passages(docs, "text", benchmark, "item_id", "text").collect():
        words, hit, found = split(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        assert (r.passages.n_words, r.passages.n_hit) == (len(words), len(hit))
        assert r.passages["items"] == sorted(str(i) for i in found if i is not None)
        for span in r.passages.spans:
            assert split(r.text[span.start : span.end]) == words[span.first : span.last + 1]


def test_token_counts_equal_the_tokenizer(docs, monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition)
    for r in count_tokens(docs, "text", definition).collect():
        assert r.n_tokens == len(whole.encode(r.text or "", add_special_tokens=False).ids)
    # Chunks cut anywhere give the same counts.
    monkeypatch.setattr("stratum.llm.tokens._CHUNK_CHARS", 7)
    text = "It's <|endoftext|> a  naïve test, é \n\n" + _prose(5, 50) + "x" * 30
    assert TokenTransducer(definition).count(text) == len(whole.encode(text, add_special_tokens=False).ids)


def test_language_of_held_out_texts(spark):
    endings = {"aa": "ak ok uk", "bb": "el il ol", "cc": "ys as is"}
    rows = [
        (i, " ".join(random.Random(i).choice("bdgt") + random.Random(i + k).choice(endings[lang].split()) for k in range(30)), lang)
        for i, lang in enumerate(list(endings) * 40)
    ]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None), (902, "", "bb")], "id long, text string, lang string")
    model = train_language_model(table.filter("id % 3 != id % 2"), "text", "lang", "id")
    got = {r.id: (r.lang_pred, r.score) for r in identify_language(table, "text", model).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows)
    assert got[900] == got[901] == got[902] == ("und", 0.0)


def test_mixture_keeps_every_share_within_a_block(spark):
    sizes, weights = {"a": 900, "b": 500, "c": 300, None: 200}, {"a": 0.4, "b": 0.3, "c": 0.2, None: 0.1}
    names = [s for s, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame(list(enumerate(names)), "id long, source string")
    got = sorted(mix_sources(table, "source", "id", weights, block_rows=5, period=20).collect(), key=lambda r: (r.mix_slot, r.mix_row))
    assert sorted(r.id for r in got) == list(range(len(names)))
    placed, slots = Counter(), {}
    for r in got:
        slots.setdefault(r.mix_slot, r.source)
    assert sorted(slots) == list(range(len(slots)))
    for slot in range(300):
        placed[slots[slot]] += 1
        assert all(abs(placed[s] - w * (slot + 1)) < 1 for s, w in weights.items())


def test_shards_are_even_and_keep_copies_together(docs):
    rows = shard_texts(docs, "doc_id", "text", 4).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.size for r in rows} == {i: len(t.encode()) + 1 for i, t in texts.items()}
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    for got in (rows, shard_in_order(docs, "text", 4).collect()):
        for shard in {r.shard for r in got}:
            own = sorted(r.slot for r in got if r.shard == shard)
            assert own == list(range(len(own)))


@pytest.mark.parametrize("copies", [300, 750, 1500])
def test_a_text_with_many_copies_leaves_other_shards_even(spark, copies):
    texts = ["the same text again " * 5] * copies + [f"{i:05d} " + "other text " * 8 for i in range(3000)]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    held = Counter()
    for r in shard_texts(table, "id", "text", 8).collect():
        held[r.shard] += r.size
    hot, rest = copies * 101, sum(len(t) + 1 for t in texts[copies:])
    fair = (hot + rest) / 8 if hot < (hot + rest) / 8 else rest / 7
    assert sorted(held) == list(range(8))
    assert all(abs(n - fair) < 0.02 * fair for n in sorted(held.values())[:7])


@pytest.mark.parametrize("at", [0, 400, 999])
def test_a_large_unit_in_order_leaves_no_shard_empty(spark, at):
    sizes = [50_000 if i == at else 100 for i in range(1000)]
    units = spark.createDataFrame(list(enumerate(sizes)), "unit long, size long")
    held = Counter()
    for r in cut_units(units, 8).collect():
        held[r.shard] += sizes[r.unit]
    assert sorted(held) == list(range(8)) and max(held.values()) == 50_000 and min(held.values()) > 5_000


def test_pseudonyms_keep_format_and_can_be_reversed(spark):
    # Made-up personal data.
    text = "card 4539 1488 0343 6467, not 4539148803436468; +1 (555) 010-2030 10.0.200.7 1987-02-28 31/12/2024 99/99/2024 jo.7@mail.example.com token = \"ab12cd34ef56ab78\""
    names = Pseudonymizer("key")
    changed, kinds = names.replace(text)
    assert kinds == ["card", "phone", "address", "date", "date", "mail", "secret"]
    assert re.sub(r"[a-z]", "a", re.sub(r"\d", "9", changed.split("+1")[0])) == re.sub(r"[a-z]", "a", re.sub(r"\d", "9", text.split("+1")[0]))
    assert "4539148803436468" in changed and "99/99/2024" in changed and "4539 1488" not in changed
    datetime.date.fromisoformat(re.search(r"\d{4}-\d\d-\d\d", changed)[0])
    assert names.replace(changed, inverse=True)[0] == text
    permutation = FeistelPermutation("key")
    assert sorted(permutation.number(i, 1000) for i in range(1000)) == list(range(1000))
    rows = pseudonymize(spark.createDataFrame([(1, None), (2, ""), (3, text)], "i int, text string"), "text", "key").collect()
    assert [(r.text, len(r.replaced)) for r in rows] == [(None, 0), ("", 0), (changed, 7)]


def test_pseudonyms_of_very_long_texts_take_seconds():
    # Made-up addresses, words and secrets.
    word, names = "x1" * 500_000, Pseudonymizer("key")
    text = f"jo@example.com {word} token={word} {word}@example.com " + " ".join(f"10.{i >> 8 & 255}.{i & 255}.7" for i in range(100_000))
    started = time.monotonic()
    changed, kinds = names.replace(text)
    assert time.monotonic() - started < 60
    assert Counter(kinds) == {"mail": 2, "secret": 1, "address": 100_000} and len(changed.split()) == len(text.split())
    assert names.replace(changed, inverse=True)[0] == text


def test_quality_counts_and_verdicts(spark, docs):
    lines = "a b\n\na b\n \nc d e f g c d e f g # $"
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000, lines)], "doc_id long, text string"))
    measured = {r.doc_id: r.counts for r in measure_texts(table, "text").collect()}
    c = measured[1000]
    assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == (16, 16, 2, 1, 10)
    assert set(measured[0]) == set(measured[1]) == {0}
    good = [(i, _prose(i, 60), 1) for i in range(1000)]
    bad = [(5000 + i, " ".join(w + "###" for w in _prose(i, 60).split()), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "id long, text string, quality int")
    kept = {r.id: r.kept for r in judge_quality(measure_texts(rows, "text").drop("quality"), "id", rows, "id", "quality").collect()}
    assert sum(kept[i] for i, *_ in good) >= 985 and sum(kept[i] for i, *_ in bad) <= 6
    none = judge_quality(measure_texts(rows, "text"), "id", rows.limit(0), "id", "quality")
    assert none.filter("kept").count() == 1060


def test_slices_of_texts_are_small():
    parts = list(text_slices(pa.array([None, *["x" * 1000] * 3000])))
    assert sum(parts, []) == [None, *["x" * 1000] * 3000]
    assert len(parts) == 3


def test_every_labelled_row_decides_on_the_threshold(spark):
    # Made-up counts of 60,000 texts, all labelled good: at most one in 200 may go.
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct")
    count = {name: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(90)) + (100 if i in (0, 1, 9) else 0) for i, name in enumerate(names)}
    count["n_repeat_words"] = F.lit(0)
    rows = spark.range(60_000).select("id", F.struct(*[c.cast("bigint").alias(n) for n, c in count.items()]).alias("counts"), F.lit(1).alias("quality"))
    gone = judge_quality(rows.drop("quality"), "id", rows, "id", "quality").filter("not kept").count()
    assert 290 <= gone <= 300


def test_repeated_passages_stay_once(spark):
    passage = _prose(1, 70)
    rows = [(1, f"{_prose(2, 50)} {passage} {_prose(3, 50)}"), (2, f"{_prose(4, 31)} {passage} {_prose(5, 80)}"), (3, _prose(6, 90)), (4, None), (None, passage), (5, "")]
    got = {r.id: r for r in drop_repeats(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()}
    assert [got[i].text for i in (1, 3, 4, None, 5)] == [rows[0][1], rows[2][1], None, passage, ""]
    left = got[2].text
    assert left.startswith(_prose(4, 31)) and left.endswith(_prose(5, 80)) and len(left.split()) < 31 + 80 + 35


def test_common_phrases_are_no_repeated_passage(spark):
    # Of four words, nearly every short phrase has been said before, but no passage.
    rows = [(i, " ".join(random.Random(i).choices(WORDS[:4], k=n))) for i, n in ((1, 30_000), (2, 30_000), (3, 400))]
    rows += [(4, rows[2][1]), (5, f"{_prose(7, 40)} {rows[2][1]}")]
    got = {r.id: r.text for r in drop_repeats(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [rows[0][1], rows[1][1], rows[2][1], ""]
    assert got[5].startswith(_prose(7, 40)) and len(got[5].split()) < 75


def test_urls_by_rule_then_vocabulary(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/")]
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://B.A.ORG/x/1?q#f": ("b.a.org", "/x/1", "a.org/x/", "block"),
        "http://aa.org/x/1": ("aa.org", "/x/1", "org/", "allow"), "http://org": ("org", "", None, "allow"), "http://casino.net/": ("casino.net", "/", None, "block"),
        "http://casinoria.net/": ("casinoria.net", "/", None, "allow"), "http://free.net/free": ("free.net", "/free", None, "allow"),
        "http://free-bets.net": ("free-bets.net", "", None, "block"), "casino.net/a": ("", "", None, "block"),
        "http://a.net/go?to=CASINO#x": ("a.net", "/go", None, "block"), "http://a.net?free=1&x=bonus": ("a.net", "", None, "block"),
        "http://a.net?free=1&x=free": ("a.net", "", None, "allow"),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, "url", rules).collect()} == cases


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    model = train_language_model(none, "text", "lang", "doc_id")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for result in (
        similar_groups(none, "doc_id", "text"), find_passages(none, "text", benchmark, "item_id", "text"), identify_language(none, "text", model),
        mix_sources(none, "source", "doc_id"), shard_texts(none, "doc_id", "text", 3), shard_in_order(none, "text", 3),
        drop_repeats(none, "doc_id", "text"), measure_texts(none, "text"), pseudonymize(none, "text", "k"), judge_urls(none, "text"),
    ):
        assert result.count() == 0
    assert find_passages(docs, "text", benchmark, "item_id", "text").filter("passages.n_hit > 0").count() == 0

"""Source audit and spelling variants against brute force, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from grantlens.llm import divergence, spelling


def _price(count, words, terms):
    return 1 + 10**9 * (count + 5) // (words + 5 * terms)


def _audit(docs, least_docs, most_terms):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = re.findall("[A-Za-z\x80-\U0010ffff]+", text or "")
        found = [w.encode().lower().decode() for w in found]
        counts[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    rows = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in holding[lang].items() if n >= least_docs]
        total = lambda c: sum(c[t] for t in kept)
        price = lambda c, t: _price(c[t], total(c), len(kept))
        together = sum((c for (other, _), c in counts.items() if other == lang), Counter())
        pairs = [
            (-sum(abs(price(own, t) - price(c, t)) for t in kept), name.encode())
            for (other, name), c in counts.items()
            if other == lang and name != source
        ]
        terms = [(price(together, t) - price(own, t), t.encode()) for t in kept if own[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(t for t in terms if t[0] < 0)[:most_terms])):
            rows += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(rows)


def test_audit(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "The", "été", "Été", "x1y", "a_b", "don't", "日本", "zz", *(f"w{chr(97 + k)}" for k in range(20))]
    docs = [
        (" ".join(rng.choice(vocabulary[k % 5 :]) for _ in range(rng.randrange(40))), rng.choice(["en", "de"]), f"s{k % 5}")
        for k in range(300)
    ]
    docs += [(None, None, None), ("", "en", "empty"), ("rare words", "xx", "a"), (None, "xx", "b"), docs[0], docs[0]]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int")
    monkeypatch.setattr(divergence, "BLOCK", 4)  # several blocks
    actual = divergence.audit(df, least_docs=10, most_terms=5).collect()
    assert sorted(map(tuple, actual)) == _audit(docs, 10, 5)
    assert divergence.audit(df.limit(0)).collect() == []


def test_prices_are_exact_for_large_counts(spark):
    count, words, terms = 7_000_000_000_000, 9_000_000_000_001, 1_000_003
    row = spark.range(1).select(divergence.price(*map(divergence.F.lit, (count, words, terms)))).first()
    by_array = divergence._prices(divergence.np.array([count]), words, terms)
    assert row[0] == by_array[0] == _price(count, words, terms)


def _edit_distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 8))): rng.randrange(1, 60) for _ in range(150)}
    words |= {"planet": 40, "plannet": 9, "plannett": 4, "plaent": 5, "lonely": 3, "x" * 3000: 3, "x" * 3001: 9}
    near = {a: [b for b in words if _edit_distance_is_one(a, b)] for a in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
    expected = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert set(map(tuple, spelling.group_variants(df).collect())) == expected
    assert spelling.group_variants(df.limit(0)).collect() == []


def test_words_never_pass_through_the_driver(spark, capsys):
    words = spelling.written(spark.createDataFrame([("planet", 9), ("plannet", 3)], "word string, n long"), "few-words")
    spelling.near_words(words).explain()
    spelling.group_variants(words).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert len(set(spelling._places("x" * 3000 + "y"))) <= spelling.REPEATS + 2


def test_words_are_counted_over_slices_of_long_texts(spark):
    docs = spark.createDataFrame([("Straße " * 200_000 + "ÉTÉ hotel-hotel",), (None,), ("",), ("hotel 1HOTEL2",)], "text string")
    counted = dict(map(tuple, spelling.count_words(docs, shortest=3, least=1).collect()))
    assert counted == {"straße": 200_000, "ÉtÉ": 1, "hotel": 4}

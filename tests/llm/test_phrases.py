"""Collocations against a plain count. All texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from clickflow.llm.phrases import collocations, frequent_phrases


def _plain_version(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        total = sum(c for words, c in count.items() if len(words) == 1)
        found = {words: c for words, c in count.items() if len(words) > 1 and c >= least}
        inside = {w[i:j] for w, c in found.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1) if j - i < len(w) and c >= count[w[i:j]]}
        ranked = []
        for words in found.keys() - inside:
            a = count[words]
            score, _, l, r = min((1000 * a * total // (count[words[:k]] * count[words[k:]]), k, count[words[:k]], count[words[k:]]) for k in range(1, len(words)))
            ranked.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, total, -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def _both(spark, rows, least, top):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, count int")
    return sorted(map(tuple, collocations(frequent_phrases(docs, least_count=least), top).collect())), _plain_version(rows, least, top)


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(3)
    parts = ["a ", "b ", "C\t", "É ", "  d ", ". ", "\n", "e ", "x", "", " f "]
    rows = [(draw.choice([None, "en", "fr"]), "".join(draw.choices(parts, k=draw.randrange(300)))) for _ in range(200)]
    # One text in many copies, one word without end, and odd rows.
    rows += [("en", "the same passage of words stands here again and again")] * 150 + [("en", "go " * 3000), (None, None), ("en", ""), ("de", "...")]
    found, expected = _both(spark, rows, 5, 40)
    assert found == expected
    assert any("same passage of words" in row[2] for row in found)


def test_no_phrase_is_frequent(spark):
    assert _both(spark, [("en", "a b c")], 2, 10)[0] == []
    assert _both(spark, [], 2, 10)[0] == []

"""Encoding, chat texts, page texts and models. All texts here are made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from clickflow.llm.bpe import encode_and_decode
from clickflow.llm.chat import format_conversations, formatted_digests
from clickflow.llm.quality import fit_quality, score_quality
from clickflow.llm.suffix_tree import score_texts
from clickflow.llm.toxicity import learn_severity, score_severity
from clickflow.llm.words import mix, word_hashes, word_spans
from clickflow.llm.wrappers import align, extract_main_text, fold

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n", "<|endoftext|>a<|startoftext|>", "Ünï ΣΑΣ é ẞ İx", "don't I'll x'S 12a3", "　a b\u0085c", "日本語 😀😀", "</w> a</w>b", "\x00a\x01", "é ́x", "ab" * 40_000]


def test_encoding_equals_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    rows = [(i, t, "clash") for i, t in enumerate(ODD)]
    for row in encode_and_decode(spark.createDataFrame(rows, "id long, text string, decoded string"), VOCABULARY).collect():
        ids = library.encode(ODD[row.id] or "", add_special_tokens=False).ids
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_conversations_read_back(spark):
    hostile = r"</turn> <turn assistant>\ \\ > é"
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 5, "assistant", None), (2, 1, None, "a"), (3, 0, "a<b>", "\n"), (None, 0, "user", "x"), (1, 1, "assistant", hostile)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in formatted_digests(format_conversations(frame)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conversation, row in found.items():
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conversation)
        learnt = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_pages_give_their_article(spark):
    page = (
        "<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a href='/'>Home</a></nav><div id='cookie-notice'>Accept</div>"
        "{open}<h1>One &amp; two</h1><p><b>Bold\n text<br><p>Next <i>p</i>art<form>Search</form>{close}<section class='comments'><p>First!</p></section><footer>End</footer>"
    )
    text = "One & two\n\nBold text\n\nNext part"
    pages = [(1, "http://a.example/1", page.format(open="<article>", close="</article>")), (2, "http://b.example/", page.format(open="<div>", close="</div>")), (3, None, None), (4, "x", ""), (5, "http://a.example/2", "plain &lt;text")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: text, 2: text, 3: "", 4: "", 5: "plain <text"}


def test_class_names_never_empty_a_page(spark):
    pages = {
        "<div class='has-sidebar'><article><p>One</p></article><div class='sidebar'>Menu</div></div>": "One",
        "<main class='no-comments'><p>Two</p><div class='comments'><p>First!</p></div></main>": "Two",
        "<div class='header-less'><p>Three</p></div>": "Three",
        "<article><p>Four</p></article><div id='comments'><article class='comment'><p>Nice</p></article></div>": "Four",
        "<article><p>Five" + "<div><b>x" * 20_000: "Five" + "\n\nx" * 20_000,
    }
    frame = spark.createDataFrame([(k, f"http://h{k}.example/", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert found == dict(enumerate(pages.values()))


def test_wrappers_find_the_article_by_what_a_host_varies(spark):
    # Made-up pages without telling tags or names. The last one has a short text and much beside it.
    pages, texts = [], []
    for k in range(12):
        own = [f"Title {k}", *(f"Paragraph {k} {n} " + "word " * 60 for n in range(1 if k == 11 else 2 + k % 4))]
        texts.append("\n\n".join(x.strip() for x in own))
        quote = "<blockquote>Said once</blockquote>" if k == 5 else ""
        texts[-1] += "\n\nSaid once" if k == 5 else ""
        beside = "".join(f"<li>Link {k} {n}</li>" for n in range(80 if k == 11 else 2))
        pages.append(f"<body><div><section><h1>{own[0]}</h1>{''.join(f'<p>{x}</p>' for x in own[1:])}{quote}<div>Tell a friend</div></section><ul>{beside}</ul></div></body>")
    frame = spark.createDataFrame([(k, "http://h.example/", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    for parts in (1, 5):
        found = {r.page_id: r.text for r in extract_main_text(frame.repartition(parts)).collect()}
        assert found == dict(enumerate(texts))


def test_long_pages_lose_their_fixed_texts_as_short_ones_do(spark):
    # Made-up pages whose elements follow each other without a pattern.
    draw = random.Random(3)
    for length in (50, 1500):
        names = draw.choices(["p", "h2", "pre", "blockquote", "h3", "dl"], k=length)
        own = [[f"Text {k} {n}" for n in range(length - k % 3)] for k in range(12)]
        pages = ["<body><div>" + "".join(f"<{name}>{x}</{name}>" for name, x in zip(names, texts, strict=False)) + "<address>Tell a friend</address></div></body>" for texts in own]
        frame = spark.createDataFrame([(k, "http://h.example/", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
        found = {r.page_id: r.text for r in extract_main_text(frame).collect()}
        assert found == {k: "\n\n".join(texts) for k, texts in enumerate(own)}


def test_wrappers_mark_optional_and_repeated_slots():
    one = fold([("h1", "", 1, "a"), ("p", "", 1, "b"), ("p", "", 2, "c"), ("div", "", 1, "d")])
    two = fold([("h1", "", 1, "x"), ("p", "", 1, "b"), ("ul", "", 1, "e"), ("div", "", 1, "d")])
    assert align(one, two) == [("h1", "", 2, ""), ("p", "+", 4, ""), ("ul", "?", 1, "e"), ("div", "", 2, "d")]


def _labelled(bad_word, seed, rows=240):
    draw = random.Random(seed)
    plain = ["river", "stone", "walks", "under", "quiet", "light", "house", "green", "seven", "paper"]
    out = []
    for i in range(rows):
        words = draw.choices(plain, k=60)
        if i % 3 == 0:
            words = bad_word(words, draw)
        out.append((i, " ".join(w + "\n" * (k % 12 == 11) for k, w in enumerate(words)), int(i % 3 != 0)))
    return out


def test_quality_on_held_out_documents(spark):
    rows = _labelled(lambda words, _: [f"{w}%%%" for w in words], 1)
    frame = spark.createDataFrame(rows, "id long, text string, label int")
    model = fit_quality(frame.where("id < 120"), "text", "label")
    scores = {r.id: r.score for r in score_quality(frame.where("id >= 120"), model).collect()}
    assert all((scores[i] >= 0.5) == (label == 1) for i, _, label in rows if i >= 120)
    odd = score_quality(spark.createDataFrame([(1, None, 2.0), (2, "", 1.0), (3, "word " * 50_000, 0.0)], "id long, text string, score double"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())


def test_severity_rises_with_insults(spark):
    insults = ["vileworm", "mudbrain", "rotgut", "snotface"]
    rows = _labelled(lambda words, draw: words + draw.sample(insults, draw.randint(1, 4)), 2)
    frame = spark.createDataFrame([(i, t, 1 - good) for i, t, good in rows], "id long, text string, label int")
    model = learn_severity(frame, "text", "label")
    tests = [(0, "river stone"), (1, "river Vileworm!"), (2, " ".join(insults)), (3, None), (4, "")]
    found = {r.id: r for r in score_severity(spark.createDataFrame(tests, "id long, text string"), model).collect()}
    assert [found[i].toxic for i in range(5)] == [False, True, True, False, False]
    assert found[0].severity < found[1].severity < found[2].severity


def test_scores_follow_word_counts(spark):
    texts = [(i, f"the {w} of the {w}") for i, w in enumerate(["sea", "sun", "sky", "Sea"] * 10)] + [(90, None), (91, "unseen the"), (92, "")]
    found = {r.id: r for r in score_texts(spark.createDataFrame(texts, "id long, text string"), "id < 90", "id").collect()}
    counts = Counter(w for i, t in texts if i < 90 for w in [*t.lower().split(), "\n"])
    total = sum(counts.values())
    for i, text in texts:
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def plain_tree_score(training, text, least_context, least_next, divergence):
    """The log10 probability of a text by a suffix tree over tuples of words."""
    runs = Counter()
    for own in training:
        tokens = ["\n", *own.split(), "\n"]
        runs.update(tuple(tokens[at - size : at + 1]) for at in range(1, len(tokens)) for size in range(3) if at >= size)
    words = {run: n for run, n in runs.items() if len(run) == 1}
    total = sum(words.values())

    def chance(context, word):
        if not context:
            return (words.get((word,), 0) + 0.5) / (total + 0.5 * (len(words) + 1))
        shorter = chance(context[1:], word)
        around = runs[context]
        if around < least_context or len(context) == 2 and not following(context[1:]):
            return shorter
        after = following(context)
        if not after:
            return shorter
        return max(after.get(word, 0) - 0.5, 0) / around + (0.5 * len(after) + around - sum(after.values())) / around * shorter

    def following(context):
        if context not in known:
            after = {run[-1]: n for run, n in runs.items() if run[:-1] == context and n >= least_next and words[run[-1:]] >= least_next}
            if len(context) == 2:
                after = {word: n for word, n in after.items() if word in following(context[1:])}
            likely = {word: runs[context] * chance(context[1:], word) for word in after}
            deviance = sum(n * math.log(n / likely[word]) - n + likely[word] for word, n in after.items())
            known[context] = after if runs[context] >= least_context and deviance >= divergence * len(after) else {}
        return known[context]

    known = {}
    tokens = ["\n", *text.split(), "\n"]
    return sum(math.log10(chance(tuple(tokens[max(0, at - 2) : at]), tokens[at])) for at in range(1, len(tokens)))


def test_scores_equal_a_plain_suffix_tree(spark):
    # Made-up texts in which some words depend on the two before them.
    draw = random.Random(5)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(draw.randrange(30)):
            follows = {("a", "b"): "c", ("c", "b"): "d"}.get(tuple(words[-2:]))
            words.append(follows if follows and draw.random() < 0.8 else draw.choice("aaabbbcdefgh"))
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    found = {r.id: r.score for r in score_texts(frame, "id >= 60", "id", least_context=30, least_next=3, divergence=1.0).collect()}
    for i in range(60):
        assert math.isclose(found[i], plain_tree_score(texts[60:], texts[i], 30, 3, 1.0), rel_tol=1e-3), i


def test_empty_corpora_have_no_scores(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), "true").collect() == []
    row = score_texts(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string"), "null").collect()[0]
    assert (row.trained, row.n_tokens, row.n_known, row.train_tokens) == (False, 3, 0, 0)


def test_conversations_in_parts_keep_their_rows(spark):
    # Made-up turns. Every conversation ends where an Arrow batch of two turns does.
    turns = [(c, t, ("user", "assistant")[t % 2], f"text {c} {t}") for c in range(12) for t in range(2 + 2 * (c % 3))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = sorted(formatted_digests(format_conversations(frame)).collect())
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        parts = format_conversations(frame, part_bytes=1)
        assert sorted((r.conv_id, r.part, r.more) for r in parts.collect()) == [
            (c, p, p < c % 3) for c in range(12) for p in range(1 + c % 3)
        ]
        assert sorted(formatted_digests(parts).collect()) == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)


def test_scores_stay_finite_where_contexts_look_alike(spark):
    # Made-up words, two of which share the upper 36 bits of their hashes.
    words = [f"w{i}" for i in range(1_500_000)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    upper = mix(word_hashes(data, starts, ends)) >> np.uint64(28)
    order = np.argsort(upper)
    at = np.flatnonzero(upper[order][1:] == upper[order][:-1])[0]
    one, two = words[order[at]], words[order[at + 1]]
    texts = [f"{one} a", f"{two} b"] * 40 + [f"{one} c", f"{two} c"]
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id < 80", "id").collect()
    assert all(math.isfinite(row.score) for row in rows)
    assert rows and {row.id for row in rows} == set(range(82))

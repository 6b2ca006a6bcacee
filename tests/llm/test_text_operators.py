"""Text operators against brute-force versions, exact round trips and empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplylens.llm.chat import conversation_digests, format_conversations, linear_messages, reply_paths
from supplylens.llm.decontamination import contamination
from supplylens.llm.jaccard_join import COUNT_BITS, near_duplicate_groups, signatures
from supplylens.llm.language import fit, identify_language, learn_languages
from supplylens.llm.licenses import license_notices
from supplylens.llm.main_text import extract_main_text, main_text
from supplylens.llm.packing import pack_documents, sum_of_squares
from supplylens.llm.quality import learn_rules, text_statistics, verdict
from supplylens.llm.toxicity import learn_toxicity, maximal_segments, score_toxicity
from supplylens.llm.url_filter import HostRule, judge_urls

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 60)])
def test_near_duplicates_match_all_pairs(documents, texts, size, percent):
    sets = {}
    for k, text in texts.items():
        words = SPACED.findall(lower(text))
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(documents, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group) - 3
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_contamination_matches_brute_force(spark, documents, texts):
    long = PLAIN.findall(lower(texts[31]))
    items = {"b": " ".join(long[100:140]), "a": " ".join(long[130:150]), "short": "one TWO three", "null": None, "": "?!"}
    items |= {"absent": " ".join(long[5:17]) + " nowhere else", "twin": " ".join(long[100:140])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = {}
    for item, text in items.items():
        words = PLAIN.findall(lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    expected = {}
    for k, text in texts.items():
        words, hit, found = PLAIN.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    found |= own
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[k] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    got = contamination(documents, benchmark).drop("spans", "items")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    same_id = documents.withColumn("doc_id", F.expr("if(doc_id % 2 = 0, null, 7)"))
    got = contamination(same_id, benchmark).drop("spans", "items")
    assert Counter(tuple(r) for r in got.collect()) == Counter((None if k % 2 == 0 else 7, *x) for k, x in expected.items())
    assert sum(x[1] > 0 for x in expected.values()) >= 3
    none = contamination(documents, benchmark.limit(0)).agg(F.sum("n_hit"), F.count("*")).first()
    assert tuple(none) == (0, len(texts))


def test_texts_stay_in_place_while_benchmark_passages_are_joined(spark, documents):
    benchmark = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    found = contamination(documents, benchmark)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == documents.count()


def test_statistics_match_brute_force(documents, texts):
    got = {r.doc_id: r for r in text_statistics(documents).collect()}
    for k, text in texts.items():
        text = text or ""
        words = SPACED.findall(text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        row = got[k]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(twice))


def test_learned_rules_find_planted_junk(spark):
    junk = [(k, "word## " * 3 + " ".join(f"w{k}x{i}#" for i in range(30)), 0) for k in range(60)]
    good = [(100 + k, " ".join(f"w{k}x{i}" for i in range(30)), 1) for k in range(200)]
    rows = spark.createDataFrame(junk + good, "doc_id long, text string, quality int")
    statistics = text_statistics(rows)
    rules = learn_rules(statistics, rows)
    kept = {r.doc_id for r in statistics.where(verdict(rules)).collect()}
    assert kept == {k for k, _, _ in good}
    assert learn_rules(statistics, rows.limit(0)) == []


def test_packing_keeps_every_token(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(documents, path, capacity=256).collect()
    for k, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(i, 256 * i) for i in range(-(-len(ids) // 256))]
        for r in own:
            part = np.array(ids[r.start : r.start + 256], "<u4")
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= -(-sum(r.length for r in rows) // 256) + 1


def test_sum_of_squares_prefers_gaps_it_fills():
    bins, offsets = sum_of_squares(np.array([6, 5, 4, 5]), 10)
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 6, 5]


def test_language_of_mixed_and_odd_texts(spark):
    parts = {"aa": ["lom", "rik", "tas"], "bb": ["zue", "vio", "quo"]}  # two made-up languages
    rng = np.random.default_rng(3)
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(n))
    rows = [(k, text(lang, 30), lang) for k in range(120) for lang in ("aa", "bb")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(labelled)
    odd = [(0, None), (1, ""), (2, "12 !?"), (3, text("aa", 8)), (4, text("bb", 20) + " " + text("aa", 5))]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [got[k].lang_pred for k in range(5)] == ["und", "und", "und", "aa", "bb"]
    assert got[0].score == 0 and 0.7 < got[4].score < 0.9
    assert fit([], []).languages == ["und"]


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_signature(percent):
    rng, met = np.random.default_rng(3), 0
    for _ in range(4000):
        size = int(rng.integers(1, 200))
        tokens = rng.integers(0, 1 << 63, 2 * size, np.uint64)
        changed = int(size * rng.random() * 0.3)
        dropped = int(rng.integers(0, changed + 1))
        a, b = tokens[:size], np.r_[tokens[dropped:size], tokens[size : size + changed - dropped]]
        both = size - dropped
        if 100 * both >= percent * (size + len(b) - both):
            met += 1
            assert len(np.intersect1d(signatures(np.sort(a), percent), signatures(np.sort(b), percent)))
    assert met > 1000


def test_sets_have_few_signatures_and_rare_ones():
    tokens = np.sort(np.random.default_rng(5).integers(0, 1 << 63, 300, np.uint64) * np.uint64(2))
    counts = np.ones(1 << COUNT_BITS, np.uint32)
    common = tokens[:200]
    counts[(common >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] = 1000
    for percent, most in [(80, 61), (85, 46)]:
        found = signatures(tokens, percent, counts)
        assert len(found) == most
        assert not len(np.intersect1d(found, common))


def test_toxic_passages_are_found(spark):
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(f"w{x}" for x in rng.zipf(1.3, n) % 3000)
    rude = "grobble snark vexhead"  # made-up insults
    rows = [(k, text(60) + (f" {rude} " + text(5) + f" {rude}" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_toxicity(table.where("doc_id < 1200"), table)
    got = score_toxicity(table.where("doc_id >= 1200"), lexicon).collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in got) >= 0.98 * len(got)
    assert all(r.passages for r in got if r.predicted)
    odd = score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), lexicon)
    assert [(r.predicted, 0 <= r.score < 0.5) for r in odd.collect()] == [(0, True)] * 2


def test_segments_are_maximal():
    places, scores = np.array([0, 2, 30]), np.array([2.0, 2.0, 3.0])
    assert maximal_segments(places, scores, -0.5) == [(0, 3, 3.5), (30, 31, 3.0)]
    rng = np.random.default_rng(8)

    def brute(words: np.ndarray, at: int = 0) -> list[tuple[int, int]]:
        """The best passage, then those to its left and right."""
        spans = [(words[a:b].sum(), -(b - a), a, b) for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
        best, _, a, b = max(spans, default=(0, 0, 0, 0))
        return brute(words[:a], at) + [(at + a, at + b)] + brute(words[b:], at + b) if best > 0 else []

    for _ in range(60):
        words = np.where(rng.random(25) < 0.3, rng.random(25) * 4, -0.7)
        hits = np.flatnonzero(words > 0)
        assert [x[:2] for x in maximal_segments(hits, words[hits], -0.7)] == brute(words)


def test_toxicity_learns_from_few_and_from_many_labels(spark):
    # Made-up texts: toxic ones hold an insult with varying ends, and slightly more of the common word "so".
    rng = np.random.default_rng(6)

    def row(k: int) -> tuple[int, str, int]:
        toxic = int(k % 6 == 0)
        words = [f"w{x}" for x in rng.zipf(1.3, 80) % 3000] + ["so"] * int(rng.random() < 0.4 + 0.1 * toxic)
        words += [f"vexhead{x}" for x in rng.integers(0, 500, 4 * toxic)]
        return k, " ".join(rng.permutation(words)), toxic

    for size in (240, 6000):
        rows = [row(k) for k in range(size)]
        table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        odd = spark.createDataFrame([(-1, None, None), (None, "", 0), (-2, "x " * 99_999, None)], table.schema)
        table = table.unionByName(odd).withColumns({"score": F.lit("own"), "label": F.lit(1), "passages": F.lit(0)})
        lexicon = learn_toxicity(table, table.where("doc_id % 4 > 0"))
        assert lexicon.other < 0 < lexicon.scale
        got = score_toxicity(table, lexicon)
        assert got.count() == size + 3 and got.where("score is null or score < 0 or score > 1").isEmpty()
        held = got.where("doc_id >= 0 and doc_id % 4 = 0").collect()
        assert sum(r.predicted == (r.doc_id % 6 == 0) for r in held) >= 0.97 * len(held)
    none = learn_toxicity(table.limit(0), table.limit(0))
    assert score_toxicity(table.limit(0), none).isEmpty()
    assert score_toxicity(table.limit(9), none).where("predicted = 1").isEmpty()


def test_chat_round_trip_and_branches(spark):
    rows = [  # made-up turns that try to break the template
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "a\\b\\p\\n<|"), (1, 2, "assistant", None),
        (2, 5, None, "x"), (2, 5, None, "x"), (3, None, "a\nb", ""),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    for conv in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        said = "".join(text for role, text in turns if role == "assistant")
        digest = hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars) == (len(turns), digest, len(said))
    tree = [(1, None, 0.0), (2, 1, 5.0), (3, 1, 1.0), (4, 3, 9.0), (5, 2, 0.0)]
    messages = spark.createDataFrame(
        [(1, m, p, "user", str(m), s) for m, p, s in tree],
        "tree long, message long, parent long, role string, text string, score double")
    paths = format_conversations(reply_paths(messages, best=2)).collect()
    assert {r.leaf: re.findall(r"\n(\d)<", r.formatted) for r in paths} == {4: ["1", "3", "4"], 5: ["1", "2", "5"]}
    assert [r.leaf for r in reply_paths(messages).select("leaf").distinct().collect()] == [4]
    assert reply_paths(linear_messages(table.limit(0))).count() == 0


def test_main_text_leaves_boilerplate_out(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use it</div>
    <script>var t="</p>";</script><article><h1>Head&amp;line</h1><p>First <b>bo</b>ld &lt;x&gt;<p>De.</p><div class="comments"><p>No!</p></div>
    </article><form>Name <input name=a></form><footer>&copy; us</footer>"""
    assert main_text(page) == "Head&line First bold <x> De."
    plain = "<div>" + "It was the best of the times and it was a long one. " * 5 + "</div><div>Short one</div><div><a>Link</a></div>"
    assert main_text(plain).endswith("Short one")
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "a < b")], "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [("", 0), ("", 0), ("a < b", 5)]


def test_layout_names_and_scripts_hide_no_article():
    article = "<article><h1>Head</h1><p>" + "Some words of the story. " * 9 + "</p></article>"
    comments = '<div class="comments"><article>' + "I liked it a lot. " * 40 + "</article></div>"
    text = "Head " + ("Some words of the story. " * 9).strip()
    for start in ('<body class="has-sidebar">', '<body><div class="page no-sidebar">', '<body><main class="with-nav">'):
        assert main_text(f"<html><head></head>{start}<div class=sidebar>Aside</div>{article}{comments}") == text
    script = "<script>for(i=0;i<n;i++){f(i)}</script>"
    assert main_text(f"<html><head>{script}</head><body>{script}{article}<style>a<b</style><p>") == text


def test_main_text_in_languages_without_known_stop_words(spark):
    menu = "<div>" + "<a href=x>Strona domowa serwisu</a> " * 6 + "</div>"
    polish = "Wczoraj wieczorem nad jeziorem zebrali się mieszkańcy okolicznych wsi, aby wspólnie świętować."
    japanese = "昨日の夕方、湖のほとりに近くの村の人々が集まり、一緒に祭りを祝いました。" * 3
    for text in (polish, japanese):
        assert main_text(f"<body>{menu}<div>{text}</div>{menu}") == text
    # a made-up language with two frequent words
    story = lambda k: " ".join(f"ka w{k}x{i} lo v{k}x{i}" for i in range(20))
    listing = " ".join(f"item{i}" for i in range(30))
    rows = [(k, "u", f'<html lang="xx"><body><div>{story(k)}</div><div>{listing}</div>') for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {k: story(k) for k in range(60)}


def test_url_rules_and_templates(spark):
    bad = [(k, f"http://H.example.org/tag/{k}?q=/x", 0) for k in range(40)]
    good = [(100 + k, f"http://h.example.org/post/{k}", 1) for k in range(60)]
    odd = [(900, None, None), (901, "no host", None), (902, "x://A.b.net", None), (903, "x://a.net/en/1#f", None)]
    pages = spark.createDataFrame(bad + good + odd, "page_id long, url string, good int")
    rules = [HostRule("net", "/", False), HostRule("a.net", "/en/", True)]
    got = {r.page_id: r for r in judge_urls(pages, rules, pages).collect()}
    assert len(got) == 104
    assert {got[k].verdict for k, _, _ in bad} == {"block"} and {got[k].verdict for k, _, _ in good} == {"allow"}
    assert got[3].template == "/tag/*" and got[3].host == "h.example.org"
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(900, 904)] == [
        ("", "", None), ("", "", None), ("a.b.net", "", None), ("a.net", "/en/1", "a.net/en/")]


def test_deep_url_branches_are_judged_apart(spark):
    start = "http://a.org/2024/05/12/news"
    rows = [(k, f"{start}/{'spam' if k % 2 else 'post'}/{k}", 1 - k % 2) for k in range(100)]
    pages = spark.createDataFrame([*rows, (100, "http://b.org/1/2/3/4/5/6", None)], "page_id long, url string, good int")
    got = {r.page_id: r for r in judge_urls(pages, [], pages).collect()}
    assert [got[k].verdict for k in range(100)] == ["allow", "block"] * 50
    assert [got[k].template for k in (1, 100)] == ["/2024/05/12/news/spam/*", "/1/2/3/4/5/6"]


def test_url_branches_on_a_mostly_good_site(spark):
    rows = [(k, f"http://a.org/news/{k}", 1) for k in range(300)]
    rows += [(1000 + k, f"http://a.org/forum/{k}", int(k % 5 < 3)) for k in range(50)]  # 60 % good
    rows += [(2000 + k, f"http://b.org/x/{name}", 1) for k, name in enumerate("pqr")]
    rows += [(3000 + k, f"http://b.org/x/bad/{k}", 0) for k in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good int").withColumn("host", F.lit("own"))
    got = {r.page_id: r for r in judge_urls(pages, [], pages).collect()}
    blocked = {k for k, r in got.items() if r.verdict == "block"}
    assert blocked == {r[0] for r in rows if "/forum/" in r[1] or "/bad/" in r[1]}
    assert {got[k].branch for k in (2000, 2001, 2002)} == {"/x/p"}
    again = pages.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
    templates = {(r.page_id, r.template) for r in judge_urls(again, [], pages).select("page_id", "template").distinct().collect()}
    assert templates == {(k, r.template) for k, r in got.items()}
    assert judge_urls(pages.limit(0), [], pages.limit(0)).isEmpty()


def test_license_notices(spark):
    texts = [
        "Intro.\nReleased under the MIT license.\nMore", "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 2.", "A driving licence is needed here.", None, "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.line, r.license) for r in license_notices(rows).orderBy("doc_id").collect()]
    assert got == [(0, 1, "MIT"), (1, 0, "Apache-2.0"), (2, 0, "GPL-2.0")]

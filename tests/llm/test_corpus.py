"""Corpus operators on small odd tables, against plain Python versions. All texts and identifiers are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from orderlake.llm import fingerprints, gated_network, mixing, near_copies, packing, page_text, private_data, quality_rules, repeated_passages, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, position string, row int, tile string, n_words int, chunk long, digest int"
PAGE_SCHEMA = "page_id long, url string, html string, text int, n_chars string"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuw") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_texts() -> list[str | None]:
    base, passage = words(300, 1), words(60, 2)
    changed = base.split()
    changed[150] = "other"
    return [
        base, base, " ".join(changed), None, "", " \n\t ", "one", "One", "één ünï €", words(40_000, 3), "same words here " * 200,
        words(80, 4) + " " + passage + " " + words(80, 5), words(90, 6) + "\n" + passage + "\n" + words(20, 7), "a\nb\nb\n\n# $ |",
        *(words(120, 10 + k) for k in range(8)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns bear the names that the operators use inside."""
    rows = [(k, t, None if k % 5 == 0 else "en", (None, "b", "a")[k % 3], None if t is None else len(t), 1, None, 2, "x", None, 3, 4) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)  # one row stands twice


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, int(k not in (10, 13)), k % 2) for k in range(20)]
    return spark.createDataFrame([*rows, (3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    for found in (
        quality_rules.judged_documents(none, labels), quality_rules.keep_good_documents(none, labels), mixing.mix_sizes(none), mixing.mixed_documents(none),
        sharding.sharded(none.select("doc_id"), ["doc_id"]), packing.packed_sequences(none), private_data.private_spans(none), private_data.masked_documents(none),
        near_copies.near_copy_groups(none, 4, 85), near_copies.without_near_copies(none), fingerprints.document_comparisons(none),
        repeated_passages.repeated_passages(none), toxicity.toxicity_scores(none, None), page_text.page_texts(spark.createDataFrame([], PAGE_SCHEMA)),
    ):
        assert found.count() == 0


def test_documents_without_an_id(spark, docs, labels):
    """Each such row gets a result, or a stated omission, and none is lost by a filter."""
    rows = spark.createDataFrame([(None, words(120, k), "en", "a", 1) for k in (31, 32)], "doc_id long, text string, lang string, source string, n_chars long")
    some = docs.select(rows.columns).distinct().unionByName(rows)
    n = some.count()
    for found in (
        quality_rules.judged_documents(some, labels), mixing.mix_sizes(some), sharding.sharded(some, ["doc_id", "text"]), private_data.private_spans(some),
        private_data.masked_documents(some), near_copies.near_copy_groups(some, 4, 85), fingerprints.document_comparisons(some), toxicity.toxicity_scores(some, None),
    ):
        assert found.count() == n and found.columns
    assert packing.packed_sequences(some).where("doc_id is null").count() >= 2
    assert near_copies.without_near_copies(some).where("doc_id is null").count() == 2
    assert repeated_passages.repeated_passages(some).where("doc_id is null").count() == 0


def test_text_counts_match_plain_python(docs, labels):
    found = by_id(quality_rules.judged_documents(docs, labels))
    for k, text in enumerate(odd_texts()):
        w = WORD.findall(text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if windows[w[i], w[i + 1], w[i + 2]] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.base_failed and r.kept)


def test_rules_are_learned_from_labels():
    cell = lambda bins, held, bad, good: quality_rules.Cell(bins, held, bad, good)
    cells = [cell((0, 0, 0, 3), h, 0, 50) for h in (True, False)] + [cell((8, 0, 0, 3), h, 20, 0) for h in (True, False)]
    rules = quality_rules.learn_rules(cells)
    assert [[c.feature for c in r] for r in rules] == [["symbols_per_100_words"]]
    assert quality_rules.learn_rules([]) == []


def test_mix_meets_the_targets(docs):
    rows = mixing.mix_sizes(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(odd_texts()[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights, total = {"a": 5, "b": 2, None: 1}, sum(sizes.values())
    capped: set = set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        share = {s: left * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items() if s not in capped}
        over = {s for s, t in share.items() if t > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for s in weights:
        assert target[s] == pytest.approx(share.get(s, 3 * sizes[s]))
        assert abs(taken[s] - target[s]) <= max(r.size for r in rows if r.source == s)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_shards_are_even_and_places_can_be_computed(docs):
    rows = sharding.sharded(docs.select("doc_id", "text"), ["doc_id", "text"], shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values()))[-1] - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for n in (1, 2, 3, 100, 1025):
        places = sharding.permuted(np.arange(n), n)
        assert sorted(places) == list(range(n))
    assert rows[5].slot * 4 + rows[5].shard == sharding.permuted(np.array([rows[5].row_number]), len(rows))[0]


def test_packing_holds_every_token_once(docs, byte_tokenizer):
    pieces, rows = defaultdict(list), packing.packed_sequences(docs.distinct()).collect()
    lengths = defaultdict(int)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        lengths[r.sequence_id] += len(r.ids) // 4
    for k, text in enumerate(odd_texts()):
        assert [i for _, ids in sorted(pieces[k]) for i in ids] == [*byte_tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    assert all(n == packing.SEQUENCE_TOKENS or n & (n - 1) == 0 for n in lengths.values())


def test_registered_packing(spark, tmp_path, byte_tokenizer):
    """Whole documents come back from the pieces, also from very long white space and named special tokens."""
    texts = ["one two", None, "a <|endoftext|> b", "x" + " " * 2_000_000 + "y", "\t\n" * 600_000, words(5000, 9)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found, places = defaultdict(list), defaultdict(list)
    for r in packing.document_packing(spark, str(tmp_path)).collect():
        found[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        places[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = np.array([*byte_tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for start, length, crc, total in sorted(found[k]):
            assert start == at and total == len(ids) and crc == zlib.crc32(ids[start : start + length].tobytes())
            at += length
        assert at == len(ids)
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]


def test_plain_identifiers_match_the_patterns():
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choice("a1.@-_2+. 5") for _ in range(rng.randint(1, 30)))
        email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert private_data.emails(text) == email and private_data.ips(text) == ip
    assert private_data.cards("pay 4111 1111 1111 1111 now") == [(4, 23)] and not private_data.cards("4111 1111 1111 1112")


@pytest.mark.parametrize(("text", "found"), [
    ("mail joe (at) example [dot] com now", "joe (at) example [dot] com"), ("joe at example dot com", "joe at example dot com"),
    ("ip １２.3４.5.６ x", "１２.3４.5.６"), ("jоhn@exаmple.com", "jоhn@exаmple.com"),
    ("call plus four four two zero seven nine four six zero", "plus four four two zero seven nine four six zero"),
    ("call plus 44 20 7946 0958", "plus 44 20 7946 0958"),
    ("ip one nine two dot one six eight dot zero dot one.", "one nine two dot one six eight dot zero dot one"),
    ("ip 192 dot one six eight [.] 0.one now", "192 dot one six eight [.] 0.one"), ("plus four four dot two zero dot 7946 dot 0958", "plus four four dot two zero dot 7946 dot 0958"),
    ("one, " * 20_000 + "1 " * 20_000, None),
    *((f"write anna at firma dot {end} today", f"anna at firma dot {end}") for end in ("pl", "ca", "au", "jp", "in", "br", "se", "ru", "dev", "ai", "museum")),
    ("anna at mail dot firma dot pl", "anna at mail dot firma dot pl"), ("stare at each dot in turn", None), ("look at polka dot dresses", None),
    ("look at the dot there", None), ("1" * 50_000, None), ("good at connect dot puzzles", None), ("arrived at platform dot matrix", None),
    ("me at noon dot dot", None), ("we sat at tables dot or line", None), ("one" + " \n" * 500_000 + "or more", None), ("( " * 300_000, None),
    ("x" + " " * 1_000_000 + "(at)" + " " * 1_000_000 + "y", None),
])
def test_disguised_identifiers_map_back_to_the_source(text, found):
    spans = private_data.all_spans(text, private_data.plain_spans(text))
    assert [text[a:b] for kind in spans.values() for a, b in kind] == ([found] if found else [])


@pytest.mark.parametrize(("text", "kind"), [
    ("john [dot] smith@example.com", "EMAIL"), ("john@example.com [dot] au", "EMAIL"), ("+44 20 79460 nine five eight", "PHONE"),
    ("+44 20 7946 09 five eight", "PHONE"), ("+44 20 7946 095 eight", "PHONE"),
])
def test_partly_disguised_identifiers_are_masked_whole(text, kind):
    plain = private_data.plain_spans(text)
    spans = private_data.all_spans(text, plain)
    assert spans[kind.lower()] == sorted([*plain[kind.lower()], (0, len(text))])
    assert private_data.masked(f"{text}, or so", private_data.all_spans(f"{text}, or so", private_data.plain_spans(f"{text}, or so"))) == f"<{kind}>, or so"
    assert private_data.masked("+44 20 7946 0958 one day", private_data.all_spans("+44 20 7946 0958 one day", private_data.plain_spans("+44 20 7946 0958 one day"))) == "<PHONE> one day"


def test_quick_look_sees_every_rewritten_text():
    rng = random.Random(6)
    parts = ["plus", "Plus", "one", "Two", "seven", "44", "7", "dot", "at", "com", "pl", "joe", "the", "[at]", "( dot )", "{.}", "a\u200bb", "\uff11", "."]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", " ", "  ", "-", ", ", "."]) for _ in range(rng.randint(1, 6)))
        assert private_data.may_hide(text) or private_data.normalised(text)[0] == text


def test_near_copies_match_brute_force(docs):
    sets = []
    for text in odd_texts():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = by_id(near_copies.near_copy_groups(docs, 4, 85))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    kept = [r.doc_id for r in near_copies.without_near_copies(docs).collect()]
    assert len(kept) == len(set(kept)) and {0, 3, 4, 11, 12} <= set(kept) and not {1, 2} & set(kept)


def test_bitmaps_bound_the_likeness_from_above():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 2**63, 900, dtype=np.uint64))
    sets = sorted((np.sort(rng.choice(pool, n, replace=False)) for n in rng.integers(600, 880, 12)), key=len)
    bounds = near_copies.likeness_bounds(np.array([len(s) for s in sets]), [near_copies.bitmap(s).tobytes() for s in sets], 60)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            assert bounds[i, j] >= exact - 1e-6 or exact < 0.6


def test_fingerprints_and_edits(docs):
    import hashlib

    texts = [t or "" for t in odd_texts()]
    found = by_id(fingerprints.document_comparisons(docs.distinct()))
    for k, text in enumerate(texts):
        after = texts[k - 1]
        n = len(text) // 3
        assert found[k].n_chars == len(text)
        assert found[k].edited_sha256 == hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()
    assert found[0].fingerprint == found[1].fingerprint and found[1].near_next == 1 and found[2].near_next > 0.8 and found[20].near_next == 0


def test_short_texts_are_contained_in_long_ones():
    long = words(3000, 50).split()
    parts = [" ".join(long[k : k + n]) for n in (5, 20) for k in range(0, 2900, 29)]
    whole, *short = fingerprints.sketches(pa.array([" ".join(long), *parts], pa.large_string()))
    found = [fingerprints.containment(s, whole) for s in short]
    assert set(found[:100]) == {1.0, None} and set(found[100:]) == {1.0}
    assert np.mean([len(s) for s in short[100:]]) > 6


def test_shared_passages_are_found_wherever_they_stand(docs):
    rows = defaultdict(list)
    for r in repeated_passages.repeated_passages(docs).collect():
        rows[r.doc_id].append(r)
    texts = odd_texts()
    assert set(rows) == {0, 1, 2, 11, 12}
    passage = words(60, 2)
    assert texts[12][rows[12][0].start : rows[12][0].stop] in passage and rows[12][0].first_doc_id == 11 and rows[12][0].kept_chars == 0


def test_chunks_cover_the_text_and_end_between_characters():
    for text in ("", "a", "é" * 500, words(500, 8), "ab" * 400):
        data = np.frombuffer(text.encode(), np.uint8)
        ends = repeated_passages.chunk_ends(data)
        parts = [bytes(data[a:b]).decode() for a, b in zip([0, *ends[:-1]], ends)]
        assert "".join(parts) == text and all(len(p) <= repeated_passages.WINDOW + 1 for p in parts)


def test_network_gradients_and_held_out_accuracy():
    rng = random.Random(3)
    texts = [words(60, 100 + k) for k in range(900)]
    marks = np.array([k % 2 for k in range(900)], np.float32)
    for k in range(1, 900, 2):
        w = texts[k].split()
        for _ in range(6):
            w[rng.randrange(60)] = rng.choice(["zonked", "quibbly"])
        texts[k] = " ".join(w)
    network = toxicity.train(texts[:800], marks[:800], steps=240)
    parts = list(gated_network.text_windows(pa.array(texts[800:] + [""])))
    scores = np.concatenate([network.text_scores(*p[1:]) for p in parts])
    assert ((scores[:100] > network.shift) == marks[800:]).mean() > 0.9 and scores[100] == -np.inf
    _, found, windows, _ = next(gated_network.text_windows(pa.array(texts[:4])))
    loss = lambda: float(np.mean(np.logaddexp(0, -(2 * marks[: len(windows)] - 1) * network.run(network.inputs(found), windows))))
    gradient = network.gradients(found, windows, marks[: len(windows)])["attention"]
    network.weights["attention"][0] += 0.01
    up = loss()
    network.weights["attention"][0] -= 0.02
    assert gradient[0] == pytest.approx((up - loss()) / 0.02, abs=2e-3)


def test_toxicity_without_labels_scores_zero(docs, labels):
    assert toxicity.train(*toxicity.training_texts(docs, labels.limit(0))) is None
    assert {r.score for r in toxicity.toxicity_scores(docs, None).collect()} == {0.0}


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body><header>Top</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First, long   paragraph<br>of the text.<p>Second <b>one</b>, also <a href="x">linked</a>.</p>
<form><input>Sign up</form></article><div id="comments"><p>Nice, really nice, great, thanks</p></div><aside>Side</aside><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 1, "x"), (2, None, None, None, None), (3, "u", "", 1, ""), (4, "u", "plain < text", 1, ""), (5, "u", "<div>" * 3000 + "deep", 1, "")], PAGE_SCHEMA)
    found = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert found == {1: "Title & more\nFirst, long paragraph of the text.\nSecond one, also linked.", 2: "", 3: "", 4: "plain < text", 5: "deep"}


@pytest.mark.parametrize("name", ["page has-sidebar", "no-sidebar", "with-header", "comments-open"])
def test_wrappers_named_after_side_elements_keep_the_article(name):
    text = "<h1>Title</h1><p>First, long paragraph.</p><p>Second, longer paragraph.</p>"
    side = '<div class="sidebar"><p>Other news</p></div><div id="comments"><article class="comment"><p>Nice, really, very, very nice, thanks</p></article></div>'
    for inner in (f"<article>{text}</article>", f"<div>{text}</div>"):
        assert page_text.main_text(f'<body><div class="{name}">{inner}{side}</div></body>') == "Title\nFirst, long paragraph.\nSecond, longer paragraph."
    assert page_text.main_text(f"<form action='/'>{text}</form>").startswith("Title")
    assert page_text.main_text('<div class="ad">Buy, buy, buy, buy now</div><article><p>Short.</p></article>') == "Short."


def test_text_beside_the_best_container_stays():
    text = "".join(f"<p>Part {k}, of a long, long text.</p>" for k in range(20))
    links = '<div><a href="/a">Home</a> <a href="/b">Shop</a></div>'
    for body in (f'<div class="text">{text}</div>', f'<div><div class="text">{text}</div></div>'):
        found = page_text.main_text(f"<body><div>{links}<h1>Title</h1><p>Intro</p>{body}<div><p>Short section</p></div>loose words<p>Ending</p></div></body>").split("\n")
        assert found[:3] == ["Title", "Intro", "Part 0, of a long, long text."] and found[-3:] == ["Short section", "loose words", "Ending"] and len(found) == 25


def test_linked_sources_and_captions_stay_and_menus_go():
    links = "<ul><li><a href='/a'>One work</a></li><li><a href='/b'>Another work</a></li></ul>"
    text = f"<h1>Title</h1><p>First, long paragraph.</p><figure><img src='x'><figcaption>A caption</figcaption></figure><p>Second one.</p><h2>Sources</h2>{links}"
    whole = "Title\nFirst, long paragraph.\nA caption\nSecond one.\nSources\nOne work\nAnother work"
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/shop'>Shop</a></li></ul>"
    for page in (f"<article>{text}</article>", f"<article>{menu}{text}</article>", f"<body>{menu}{text}</body>", f"<body>{menu}<div>{text}</div>{menu.replace('ul', 'nav')}</body>"):
        assert page_text.main_text(page) == whole
    assert page_text.main_text(f"<body>{menu}<p>First, long paragraph.</p>{menu}</body>") == "First, long paragraph."


@pytest.mark.parametrize(("page", "text"), [
    ('<body><svg class="i"/><p>Text one, two.</p></body>', "Text one, two."),
    ("<html><head><title>t</title><body><p>Text</p></body>", "Text"), ("<head><title>t</title>Hello <b>you</b>", "Hello you"),
    ('<article><div class="post-header"><h1>Title</h1></div><div class="overflow-hidden"><p>One.</p></div><p class="side-effects">Two.</p>'
     '<section id="search-algorithms"><p>Three.</p></section><div class="share-buttons">Share</div><div id="sidebar">News</div></article>', "Title\nOne.\nTwo.\nThree."),
    ("""<p title='it"s'>a</p><p class="x"">b > c</p><p title="d > e">f</p>""", "a\nb > c\nf"),
    *((f"<p>x</p>{odd * 200_000}", None) for odd in ("<a ", '<a b=">" ', "<! ", "<!--", "<p class='", "<")),
])
def test_faulty_and_plain_html_keeps_its_text(page, text):
    """Unclosed markup is text and takes linear time."""
    found = page_text.main_text(page)
    assert found == text if text else found.startswith("x")


def test_pipeline_stages_keep_the_columns(spark, docs, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.count() > 0, name
        if name != "packing":
            assert kept.columns == docs.columns
        if name == "quality rules":
            assert {11, 12} <= {r.doc_id for r in kept.collect()} and not {3, 4, 10} & {r.doc_id for r in kept.collect()}

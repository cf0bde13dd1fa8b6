"""The corpus operators on small tables, odd rows included.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, exact_dedup, jaccard_join, mixing, one_bit_search
from marquee.llm import site_quality, token_files, toxicity, warc_audit
from marquee.llm.html_template import extract
from marquee.llm.shingles import set_id, shingle_set

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
NEAR = " ".join(WORDS[:390] + ["other"] * 3)
DOCS = [
    (1, LONG), (2, LONG.upper()), (3, NEAR), (4, ""), (5, None), (6, "   \n\t"),
    (7, "one two"), (8, "ONE  two"), (9, "é É ß 漢字 'tis"), (9, "a repeated key"),
    (None, "no key"), (10, "one two"), (10, "one two"), (11, "x" * 5000), (12, " " * 3000 + "end"),
]
SCHEMA = "doc_id long, text string, kept string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "clash", "en", "s") for k, t in DOCS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none):
    rows = exact_dedup.mark_copies(docs, filter_bits=1 << 10).collect()
    assert len(rows) == len(DOCS) and exact_dedup.mark_copies(none).count() == 0
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(r.text_sha256, []).append(r)
    for group in groups.values():
        keys = [r.doc_id for r in group if r.doc_id is not None]
        assert sum(r.kept for r in group) == 1
        assert {(r.keep_id, r.group_size) for r in group} == {
            (max(keys, default=None), len(group))}
    empty = hashlib.sha256(b"").hexdigest()
    assert {r.doc_id for r in groups[empty]} == {4, 5}


def test_bpe_equals_whole_text_encoding_at_any_chunk_size(docs, none):
    whole = byte_bpe._encoding(byte_bpe.read_ranks())
    expected = sorted((str(k), whole.encode_ordinary(t or "")) for k, t in DOCS)
    for chunk, overlap in ((1 << 16, 1 << 10), (100, 20), (7, 3)):
        rows = byte_bpe.decode(byte_bpe.encode(docs, chunk_chars=chunk, overlap=overlap)).collect()
        assert sorted((str(r.doc_id), r.tokens) for r in rows) == expected
        assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert byte_bpe.encode(none).count() == 0


def _by_brute_force(rows):
    sets = [set(shingle_set(t).tolist()) for _, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    keys = {}
    for (key, _), group in zip(rows, label):
        if key is not None:
            keys[group] = min(key, keys.get(group, key))
    return sorted((str(k), len(s), str(keys.get(g))) for (k, _), s, g in zip(rows, sets, label))


def test_near_duplicates_equal_brute_force(docs, none):
    rows = jaccard_join.near_duplicates(docs).collect()
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows)
    assert found == _by_brute_force(DOCS)
    assert jaccard_join.near_duplicates(none).count() == 0
    kept = {r.doc_id for r in jaccard_join.one_of_each(docs).collect()}
    assert {1, 4, 5, 6, 7, 9, 11, None} <= kept and not kept & {2, 3, 8, 10}


def test_region_join_connects_what_links_connect():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 1 << 62, 60).astype(np.uint64)
        for _ in range(25):
            own = rng.integers(0, 1 << 62, rng.integers(0, 14)).astype(np.uint64)
            sets.append(np.unique(np.concatenate([rng.permutation(base)[: 60 - len(own)], own])))

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in set(label)}

    true = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
            if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))]
    assert groups(jaccard_join.join_region(sets, smallest=8)) == groups(true)


def test_large_regions_are_joined_like_small_ones(spark):
    # Made-up texts: chains in which only neighbours are near enough, and loose ones between.
    texts = [" ".join(WORDS[i : i + 60]) for i in (*range(0, 160, 6), 200, 225, 250)]
    texts += [f"{texts[0]} {i}" for i in range(5)]
    rows = list(enumerate(texts))
    sets = [shingle_set(t) for t in texts]
    table = spark.createDataFrame(
        [(1, set_id(s), bytearray(s.tobytes())) for s in sets],
        "region long, node long, shingles binary")
    expected = {int(key): int(component) for key, _, component in _by_brute_force(rows)}
    number = {set_id(s): i for i, s in enumerate(sets)}
    for limit, pivots in ((8, 3), (8, 30), (100, 3)):
        found = {i: i for i in number.values()}
        links = jaccard_join.join_regions(table, limit, pivots).collect()
        for _ in links:
            for a, b in links:
                found[number[a]] = found[number[b]] = min(found[number[a]], found[number[b]])
        assert found == expected


def test_long_words_that_differ_far_apart_are_different():
    word = ["x"] * 9000  # made up
    one, other = list(word), list(word)
    one[5], one[5 + 4096], one[70], one[70 + 4096] = "abba"
    other[5], other[5 + 4096], other[70], other[70 + 4096] = "baab"
    assert shingle_set("".join(one)).tolist() != shingle_set("".join(other)).tolist()


def test_mixture_keeps_every_document_and_the_limit(spark, none):
    rows = [(i, "a b c", "big" if i % 10 else None) for i in range(2000)]
    drawn = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                       max_repeats=2.0).groupBy("doc_id", "source").count().collect()
    assert len(drawn) == 2000 and max(r["count"] for r in drawn) <= 2
    repeated = [r["count"] for r in drawn if r.source is None]
    assert abs(sum(repeated) / len(repeated) - 2) < 0.05
    assert mixing.mix(none).count() == 0


def test_mixture_weighs_texts_without_spaces(spark):
    # Made up: equally large sources, one of them written without spaces.
    rows = [(i, "漢字" * 20 if i % 2 else "words " * 20, "ab"[i % 2]) for i in range(400)]
    drawn = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert drawn.count() == 400


def test_exponent_meets_the_entropy():
    sizes, counts = np.array([1000.0, 10.0]), np.array([1, 5])
    a = mixing.choose_exponent(sizes, counts, max_repeats=1e9, max_entropy=1.0)
    weights = sizes**a / (sizes**a * counts).sum()
    assert math.isclose(-(counts * weights * np.log(weights)).sum(), 1.0, abs_tol=1e-6)


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 32)).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (320, [0.0] * 32), (340, [float("nan")] * 32), (360, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = one_bit_search.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 300, 20):
        score = (exact * exact[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(300), -score))[:5].tolist()
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best))
    assert len(found) == 75 and hits >= 0.9 * 75
    assert one_bit_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(token_files.read_tokenizer())
    target = f"{scratch}/tokens"
    written = token_files.write_tokens(docs, target, length=16, files=3, file_tokens=700)
    assert written.count() > 3
    rows = sorted(token_files.read_documents(spark, target, written).collect(),
                  key=lambda r: r.start)
    ordered = sorted(DOCS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (key, text) in zip(rows, ordered, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.key, row.start) == (key, start)
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)
    assert os.listdir(target)


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><li>Menu</nav><div class='ad'>Buy</div>"
            "<article><h1>A &amp; B</h1><p>one\n two<br>three<p><b>four<script>var x='</p>'</script>"
            "<div class='comments'>me too</div></article><footer>F</footer>")
    rows = [(1, "http://h.example/1", page), (2, None, None), (3, "http://h.example/2", "")]
    # Made-up pages of one host: a line that comes with every page is not its text.
    rows += [(i, "http://t.example/", f"<body><div>Same line</div><section>Text {i}</section>")
             for i in range(10, 30)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in extract(table).collect()}
    assert text[1] == "A & B\none two three\nfour"
    assert text[2] == text[3] == "" and text[10] == "Text 10"


def texts_of(spark, pages):
    """The main texts of made-up pages of one host."""
    rows = [(i, "http://t.example/", page) for i, page in enumerate(pages)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_template_among_plain_siblings(spark):
    # Made up: the menu comes twice, and every other page has a notice.
    pages = [f"<body><div>Menu</div>{'<div id=n>Note</div>' * (i % 2)}<div>Text {i}</div>"
             "<div>Copyright</div><div>Menu</div></body>" for i in range(24)]
    assert texts_of(spark, pages) == [f"Text {i}" for i in range(24)]


def test_articles_keep_what_they_repeat(spark):
    # Made up: one article comes twelve times, and all have the same headings.
    recipe = "<h2>Cake</h2><h3>Ingredients</h3><ul><li>two eggs<li>flour</ul><h3>Method</h3><p>Bake it</p>"
    others = [f"<h2>Dish {i}</h2><h3>Ingredients</h3><p>Thing {i}</p><h3>Method</h3><p>Cook {i}</p>"
              for i in range(20)]
    pages = [f"<body><div>Menu</div><article>{a}</article><footer>{n}</footer></body>"
             for n, a in enumerate([recipe] * 12 + others)]
    assert texts_of(spark, pages) == ["Cake\nIngredients\ntwo eggs\nflour\nMethod\nBake it"] * 12 + [
        f"Dish {i}\nIngredients\nThing {i}\nMethod\nCook {i}" for i in range(20)]


def test_template_decides_in_spite_of_element_names(spark):
    # Made up: texts beside teaser cards, boilerplate in an article, a form around all.
    cards = [f"<article>Card</article><div>Long text {i}</div>" for i in range(12)]
    assert texts_of(spark, cards) == [f"Long text {i}" for i in range(12)]
    inside = [f"<main><p>Share this</p><p>Text {i}</p></main>" for i in range(12)]
    assert texts_of(spark, inside) == [f"Text {i}" for i in range(12)]
    form = [f"<form><nav>Menu</nav><p>Text {i}</p></form>" for i in range(12)]
    assert texts_of(spark, form) == [f"Text {i}" for i in range(12)]
    # Pages that are all alike, or too few, show no template.
    assert texts_of(spark, ["<nav>Menu</nav><main>Text</main>"] * 12) == ["Text"] * 12
    assert texts_of(spark, ["<article>Card</article><div>Long text</div>"]) == ["Card\nLong text"]


def test_audit_finds_just_the_damage(spark):
    whole = [("a", i * 70_000, bytearray(b"record %d" % i)) for i in range(60)]
    broken = [r for r in whole if r[1] != 70_000]
    broken[30] = ("a", broken[30][1], bytearray(b"flipped"))
    broken.append(("b", 0, bytearray(b"new")))
    schema = "archive string, offset long, record binary"
    master, copy = spark.createDataFrame(whole, schema), spark.createDataFrame(broken, schema)
    found = {(r.archive, r.offset, r.problem) for r in warc_audit.audit(copy, master).collect()}
    assert found == {("a", 70_000, "missing"), ("a", 31 * 70_000, "changed"), ("b", 0, "surplus")}
    assert warc_audit.audit(master, master).count() == 0


def test_toxicity_sees_through_disguises(spark):
    # Made-up insults; apart from them, both kinds of sentence use the same words.
    plain = [f"you are an early guest about {w} and the weather is fine" for w in WORDS]
    rude = [f"you are an idiot about {w}" for w in WORDS[:80]]
    rows = [(i, t, int(i >= len(plain))) for i, t in enumerate(plain + rude)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    characters = toxicity.character_model(table)
    assert toxicity.restore(characters, "1d10t") == "idiot"
    model = toxicity.train(table.drop("toxic"), table.drop("text"), characters)
    asked = spark.createDataFrame(
        [(1, "what an 1d10t"), (2, "i d i o t"), (3, "fine weather"), (4, ""), (5, None)],
        "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score(asked, model).collect()} == {
        1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


@pytest.fixture(scope="module")
def insults(spark):
    """A model learnt from made-up insults in plain spelling."""
    rude = ["stupid", "idiot", "useless", "worthless", "trash"]
    rows = [(2 * i + k, f"the weather is {w} and fine for a guest in the little house {i}", k)
            for i in range(300) for k, w in enumerate(["warm", rude[i % 5]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    characters = toxicity.character_model(table)
    return toxicity.train(table.drop("toxic"), table.drop("text"), characters)


@pytest.mark.parametrize("word", [
    "idi07", "usele$$", "worthle55", "stuupid", "ttrraasshh", "s  t  u  p  i  d", "i/d/i/o/t",
    "st upid", "$ t u p i d", "stu" + "u" * 5000 + "pid", "u s e l e s s", "1D10T!", "i+d+i+o+t",
    "i    d \n  i    o    t", "i-----d-----i-----o-----t", "st up 1 d",
])
def test_every_kind_of_disguise_is_scored(spark, insults, word):
    # Made-up disguises, none of which is in the labelled texts.
    asked = spark.createDataFrame([(1, f"so {word} of you"), (2, "so warm! (2nd) of all, it is")],
                                  "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score(asked, insults).collect()} == {1: 1, 2: 0}


def test_character_counts_are_exact(spark):
    # Made up: more distinct trigrams than a small table of counters would tell apart.
    text = "".join(chr(0x4E00 + i * 7919 % 20_000) for i in range(300_000)) + "𠀀𠀁𠀂"
    model = toxicity.character_model(spark.createDataFrame([(text,), ("abab",)], "text string"))
    a, b, c = (ord(x) for x in text[:3])
    assert model.count(a, b, c) == model.count(a, b, 0) == model.count(0, b, c) == 15
    assert model.count(*map(ord, "𠀀𠀁𠀂")) == model.count(*map(ord, "aba")) == 1
    assert model.count(*map(ord, "abc")) == 0


def test_a_sign_may_be_the_next_letter():
    pattern = toxicity.disguises({"silly", "follow"})
    for word in ("s 1 l l y", "s i 1 1 y", "s11ly", "f o 1 1 o w", "f011ow"):
        assert pattern.fullmatch(word)


def test_short_words_are_found_if_all_letters_are_apart():
    pattern = toxicity.disguises({"oaf"})
    assert pattern.match("o a f") and pattern.match("0-a--f") and pattern.match("ooaf")
    assert not pattern.match("o af") and not pattern.match("oa f")


def test_columns_with_any_name_stay_as_they_are(spark):
    names = ["doc_id", "text", "_bits0", "_word", "_key", "_null", "a.b"]
    rows = [(i, f"one two three four five {i}", 1, 2, 3, 4, 5) for i in range(8)]
    table = spark.createDataFrame(rows, names)
    marked = exact_dedup.mark_copies(table)
    assert marked.columns[:7] == names and {tuple(r)[:7] for r in marked.collect()} == set(rows)
    kept = jaccard_join.one_of_each(table)
    assert kept.columns == names and {tuple(r) for r in kept.collect()} == set(rows)


def test_the_whole_pipeline(spark, scratch, none):
    import corpus_pipeline

    # Made-up documents: half are insulting, and every text comes twice.
    rows = [(4 * i + k, f"the weather is {'worthless' if k % 2 else 'warm'} and fine for guest {i} of "
             f"{' '.join(rng.choices(WORDS, k=30))}", "en", "ab"[i % 2], 0, k % 2)
            for i in range(60) for rng in [random.Random(i)] for k in (0, 1)]
    rows += [(r[0] + 2, r[1].upper(), *r[2:]) for r in rows]
    table = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, toxic int")
    for name, docs in (("full", table), ("empty", table.limit(0))):
        docs.drop("toxic").write.parquet(f"{scratch}/{name}/documents.parquet")
        docs.select("doc_id", "toxic").write.parquet(f"{scratch}/{name}/labels.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    assert {r.doc_id for r in found} == {4 * i + 2 for i in range(60)}
    texts = {r[0]: r[1] for r in rows}
    whole = byte_bpe._encoding(byte_bpe.read_ranks())
    assert all(r.tokens == whole.encode_ordinary(texts[r.doc_id]) for r in found)
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0


def test_site_scores(spark, none):
    rows = [(i, "A fine text about towns." if i % 3 else "### $$$ ||| %%%", "h", "p", int(i % 3 > 0))
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int")
    weights = site_quality.learn(table.drop("quality"), table)
    found = site_quality.score_sites(table, weights, F.col("host"), F.col("path")).collect()
    assert all(r.kept == (r.quality == 1) for r in found)
    assert site_quality.score_sites(none, weights, F.col("lang"), F.col("source")).count() == 0


def test_quick_look_finds_what_the_patterns_find():
    # Made-up texts with disguised, stretched and unusual characters.
    texts = ["", "a", "ab c", "1d10t x", "so s t u p i d!", "s.t.u.p.i.d", "mooo ron", "½x ²y été",
             "tail 𝒜bc", "a_b_c_d_e", "(word) 10 20 30", "€uro..... - - - -", "plain words only"]
    for text in texts:
        words, disguised, stretched = toxicity.look(text)
        assert words == set(toxicity.WORD.findall(text))
        assert disguised or not toxicity.DISGUISED.search(text)
        assert stretched == bool(toxicity.TRIPLED.search(text))


def test_telling_features_are_the_known_ones_among_all():
    words = {"ab", "abc", "abcd", "abcdefgh", "xyzzyxyzzy"}
    known = {"abc", "abc~", "abcdefg~", "xyz~", "ab~", "other"}
    assert toxicity.Telling(known).features(words) == toxicity.features(words) & known


def test_word_encoder_with_letters_that_are_taken_apart():
    encoder = token_files.WordEncoder(token_files.read_tokenizer(), np.dtype("<u2"))
    # Letters of all scripts that normalisation turns into a letter and a mark, before every stop.
    parted = [chr(c) for c in range(0x80, 0x2FFFF)
              if chr(c).isalpha() and len(unicodedata.normalize("NFC", chr(c))) > 1]
    assert "\u095d" in parted
    for text in [f"ka{letter}{stop}" for letter in parted for stop in token_files.STOPS]:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected, text


def test_word_encoder_equals_the_library():
    encoder = token_files.WordEncoder(token_files.read_tokenizer(), np.dtype("<u2"))
    rng = random.Random(5)
    letters = "aAjJT\u017fK\u0130\u03a3\u03c3's't.,;:!? \n\t\u0331\u0301\u030c\u00e91\u00bd_<|>-\u4e2d "
    texts = ["", "It's, don't. 'S 'll, a.'s ,',.x", "ΟΔΟΣ. ΟΣ,", "<|endoftext|>. x", "a\r\nb.\tc,"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(5000)]
    for text in texts:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected, text

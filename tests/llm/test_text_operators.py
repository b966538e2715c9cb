"""Text operators on small rows against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismart.llm import bpe, exact_dedup, html_text, language_id, line_dedup, packing, quality, simhash, toxicity, url_filter
from seismart.llm.queries import URL_RULES, tokenizer_json
from seismart.llm.rows import sample_of_each
from tests.conftest import data_root

SYLLABLES = "ka lo mi ter an sho vel quin dar ro est ulm".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list:
    """Nulls, empty and blank texts, repeats, a very long text, signs and several scripts."""
    rng = random.Random(5)
    long = " ".join(words(rng, 40_000))
    return [None, "", " \n\t ", "one", "Same text", "same TEXT", "Same text", long, "É é ß\x0bx", "日本語 🙂 <|endoftext|> b", "a\n\nb\na\na b c a b c"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts in a table whose other columns have names that operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", None, i, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, score string")


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def slow_fingerprint(text: str | None, n: int = 3) -> int:
    split = (text or "").encode().lower().split()
    shingles = [b" ".join(split[i : i + n]) for i in range(max(1, len(split) - n + 1))] if split else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark, odd):
    found = by_id(simhash.near_duplicates(odd))
    texts = odd_texts()
    assert [found[i].fingerprint % 2**64 for i in range(len(texts)) if i != 7] == [slow_fingerprint(t) for i, t in enumerate(texts) if i != 7]
    assert found[0].component_id == found[1].component_id == found[2].component_id == 0
    assert found[4].component_id == found[5].component_id == 4


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_similar_fingerprints_connect_like_all_pairs(spark, bits):
    rng = random.Random(bits)
    base = [rng.getrandbits(63) for _ in range(12)]
    prints = sorted({b ^ sum(1 << i for i in rng.sample(range(63), rng.randint(0, 4))) for b in base for _ in range(12)})
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {p: low if r == high else r for p, r in root.items()}
    docs = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.similar_fingerprints(docs, bits)
    assert all((r.fingerprint ^ r.other).bit_count() <= bits for r in links.collect())
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == root


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text).cast("string")])
def test_exact_copies_even_if_hashes_collide(odd, content_hash):
    texts = [(t or "").encode().lower() for t in odd_texts()]
    found = by_id(exact_dedup.duplicate_groups(odd, content_hash=content_hash))
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if t == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256(text).hexdigest()
    assert exact_dedup.drop_copies(odd).columns == odd.columns


def test_dropping_copies_tells_rows_of_one_id_apart(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(words(rng, 60)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a.upper()), (3, c), (3, c), (3, c), (None, b), (None, d), (None, d), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, row string, mark int")
    for keep, of_a, of_none in ((exact_dedup.drop_copies, (2, a.upper()), (5, "")), (simhash.keep_one_of_each, (1, a), (4, None))):
        kept = keep(docs)
        assert kept.columns == docs.columns
        assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([of_a, (1, b), (3, c), (None, d), of_none])
        assert keep(docs.limit(0)).count() == 0


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    words_json, bytes_json = tokenizer_json("word_bpe_49k.json"), tokenizer_json("byte_bpe_50k.json")
    assert simhash.near_duplicates(none).count() == exact_dedup.duplicate_groups(none).count() == 0
    assert packing.pack(none, words_json).count() == bpe.round_trip(none, bytes_json).count() == 0
    assert quality.judge(none).count() == line_dedup.repeated_lines(none).count() == 0
    model = language_id.train(none)
    assert {r.lang_pred for r in language_id.identify(odd, model).collect()} == {"und"}
    toxic = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.3 for r in toxicity.score(odd, toxic).collect())


def test_languages_by_held_out_accuracy(spark, odd):
    rng = random.Random(1)
    sounds = {"aa": "bra kro ulf", "bb": "sel mia noe", "cc": "tzi pok wux", "dd": "gha rii odo"}
    rows = [(i, " ".join("".join(rng.choices(sounds[x].split(), k=2)) for _ in range(20)), x) for i in range(400) for x in [rng.choice([*sounds])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 300"))
    found = by_id(language_id.identify(docs.where("doc_id >= 300"), model))
    assert sum(found[i].lang_pred == x for i, _, x in rows[300:]) >= 98
    assert by_id(language_id.identify(odd, model))[0].lang_pred == "und"
    assert len(language_id.codewords(9)) == 9 and language_id.codewords(4).shape == (4, 7)


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, "tzi pok wux" if i < 3 else "bra kro ulf" if i % 2 else "sel mia noe", "rare" if i < 3 else "ab"[i % 2]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, training_rows=60)
    assert model.languages == ["a", "b", "rare"] and model.predict("pok tzi")[0] == "rare"
    sizes = {r.lang: r["count"] for r in sample_of_each(docs, "doc_id", "lang", 600, 50).groupBy("lang").count().collect()}
    assert sizes["rare"] == 3 and 200 < sizes["a"] < 400 and 200 < sizes["b"] < 400


def test_toxicity_finds_misspellings_and_spares_quotation(spark):
    rng = random.Random(3)
    insults = ["grumblefoot", "snotwhistle", "dunderpate"]  # made-up insults
    rows = []
    for i in range(400):
        text, toxic = words(rng, 80), int(i % 5 == 0)
        for _ in range(5 * toxic):
            text[rng.randrange(80)] = rng.choice(insults)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    plain = " ".join(words(rng, 60))
    tests = [(r[0], r[1]) for r in rows[300:]] + [
        (1000, f"{plain} grumblef00t snotwhstle dunderpatte grumbleffot {plain}"),
        (1001, f'{plain} he said "grumblefoot" {plain}'), (1002, None), (1003, ""),
        (1004, f"{plain} grumblefot snotwhistl {plain}"),
    ]
    found = {r.id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert sum((found[i] >= 0.3) == bool(t) for i, _, t in rows[300:]) >= 98
    assert found[1004] > found[1001] and found[1002] < 0.3 and found[1003] < 0.3 and found[1001] < 0.3


def test_toxicity_finds_misspellings_of_inflected_words(spark):
    rng = random.Random(4)
    insults = ["zwaddle", "zwaddles"]  # made-up insults
    rows = [(i, " ".join([*words(rng, 60), *[insults[i // 4 % 2]] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert "zwaddle$" not in model.lexicon
    lexicon = toxicity.Lexicon(model.lexicon, model.known, model.forms)
    assert all(lexicon.find(w)[1] for w in ("zw4ddle", "zvaddles", "zwdddle", "waddles"))
    assert lexicon.find("zwaddles")[0] > lexicon.find("zw4ddles")[0] > lexicon.find("paddles")[0] == 0


def test_byte_pair_codec_equals_the_tokenizers_library():
    text = tokenizer_json("byte_bpe_50k.json")
    library, codec = Tokenizer.from_str(text), bpe.BytePairCodec(text)
    rng = random.Random(4)
    made = ["".join(rng.choices("ab cdehil'\n", k=rng.randint(1, 60))) for _ in range(1500)]
    for t in [*odd_texts(), *made, "a" * 3000]:
        ids = codec.encode(t)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(t or "", add_special_tokens=False).ids
        assert codec.decode(ids) == (t or "")


def test_packing_places_every_token_once(odd):
    text = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    rows = packing.pack(odd, text, max_tokens=512).collect()
    for i, t in enumerate(odd_texts()):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in own] == [(s, min(512, len(ids) - s)) for s in range(0, len(ids), 512)]
    used: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 512 and len(used) == -(-sum(used.values()) // 512)


def test_packing_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(0)
    counts = np.bincount(np.clip(rng.lognormal(6, 1, 50_000).astype(int), 1, 2048), minlength=2049)
    planned = packing.plan_sequences(counts)
    packed = Counter()
    for runs, times in planned:
        assert sum(length * n for length, n in runs) <= 2048
        for length, n in runs:
            packed[length] += n * times
    assert all(packed[n] == counts[n] for n in range(2049))
    assert sum(times for _, times in planned) <= 1.001 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_main_text_leaves_out_everything_else():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
    <div class="cookie notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>&nbsp;word.<p>Second
      line<div class="ad">Buy</div><ul><li>x<li>y</ul><form>Mail <input></form><section class="comments"><p>Nice!</p></section></article>
    <aside>More</aside><script>var a = "<p>no</p>";</script><!-- <p>no</p> --><footer>&copy;</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst bold word.\nSecond line\nx\ny"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a") == ""
    assert html_text.main_text("<div>open <p>text") == "open\ntext"


def test_branches_that_repeat_over_a_site_go(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 12)) for _ in range(20)]
    pages = [(i, "http://a.example/x", f"<body><div class=top>Welcome back</div><div class=story><p>{t}</p></div></body>") for i, t in enumerate(texts)]
    pages += [(100, None, None), (101, "http://b.example/", "<div class=top>Welcome back</div>")]
    found = by_id(html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert [found[i].text for i in range(20)] == texts
    assert found[100].text == "" and found[101].text == "Welcome back"


def test_repeated_parts_of_a_site_without_names_go(spark):
    rng = random.Random(7)
    texts = [[" ".join(words(rng, 12)) for _ in range(1 + i % 2)] for i in range(40)]
    pages = []
    for i, own in enumerate(texts):
        story = "".join(f"<p>{t}</p>" for t in own)
        pages.append((i, "http://a.example/x", f"<body><div>Home<ul><li>News<li>Mail</ul></div><div>{story}<p>Write to us</p></div><div>All rights reserved</div></body>"))
    found = by_id(html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert [found[i].text for i in range(40)] == ["\n".join(own) for own in texts]


def slow_measures(text: str | None) -> tuple:
    split = (text or "").encode().split()
    threes = [*zip(split, split[1:], split[2:])]
    often = Counter(threes)
    covered = {i + k for i, t in enumerate(threes) if often[t] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return len(split), len(b"".join(split).decode()), sum((text or "").count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_limits(spark, odd):
    rng = random.Random(7)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = by_id(quality.judge(odd))
    assert [tuple(found[i][n] for n in names) for i in range(len(found))] == [slow_measures(t) for t in odd_texts()]
    rows = [(i, " ".join(w + "#$%" * (i % 20 == 0) for w in words(rng, 100)), "en", "s") for i in range(400)]
    kept = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(kept[i].kept == (i % 20 != 0) and not kept[i].base_failed for i in range(400))


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "https://anet/es/": ("anet", "/es/", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.org/casino/win/7": ("x.org", "/casino/win/7", None, "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    both, one, other = ["path:casino", "path:win"], ["path:casino"], ["path:win"]
    marked = [(both, True)] * 9 + [(one, False)] * 5 + [(other, False)] * 5
    mined = url_filter.mine_rules(spark.createDataFrame(marked, "tokens array<string>, bad boolean"), 0.1, 0.8)
    assert [sorted(r.tokens) for r in mined.collect()] == [both]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = by_id(url_filter.judge(pages, URL_RULES, mined))
    assert [tuple(found[i])[1:] for i in range(len(urls))] == [*urls.values()]


def test_a_small_bad_host_is_found_among_many_clean_ones(spark):
    clean = spark.range(12_000).select(F.array(F.lit("host:com"), F.concat(F.lit("host:h"), F.col("id") % 50)).alias("tokens"), F.lit(False).alias("bad"))
    spam = spark.range(20).select(F.array(F.lit("host:com"), F.lit("host:spam")).alias("tokens"), F.lit(True).alias("bad"))
    mined = url_filter.mine_rules(clean.union(spam))
    assert [(r.tokens, r.confidence, r.anchor) for r in mined.collect()] == [(["host:spam"], 1.0, "host:spam")]
    assert url_filter.mine_rules(clean).count() == url_filter.mine_rules(clean.limit(0)).count() == 0


def test_line_classes_equal_all_pairs(spark):
    rng = random.Random(8)
    lines = [" ".join(words(rng, 8)).ljust(30, "x") for _ in range(25)]
    texts = []
    for _ in range(60):
        chosen = [list(x) for x in rng.choices(lines, k=3)]
        for line in chosen:
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(len(line))] = rng.choice("kq ")
        texts.append("\n".join(["short", *map("".join, chosen)]))
    flat = [(i, at, x) for i, t in enumerate(texts) for at, x in enumerate(t.split("\n"))]
    root = [*range(len(flat))]
    for a in range(len(flat)):
        for b in range(a):
            one, other = flat[a][2], flat[b][2]
            if root[a] != root[b] and (one == other or min(len(one), len(other)) >= 30 and line_dedup.within(one, other, 2)):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    want = {i: [at for k, (d, at, _) in enumerate(flat) if d == i and root[k] != k] for i in range(60)}
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (61, "")], "doc_id long, text string")
    found = by_id(line_dedup.repeated_lines(docs))
    assert {i: found[i].repeated for i in range(60)} == want
    assert found[60].n_lines == found[61].n_lines == 0
    cleaned = by_id(line_dedup.without_repeated_lines(docs))
    assert cleaned[5].text.split("\n") == [x for at, x in enumerate(texts[5].split("\n")) if at not in want[5]]


def test_short_lines_repeat_only_if_equal(spark):
    texts = ["All rights reserved.\n\nChapter 1", "版权所有。\nAll rights reserved.\n \u3000\nChapter 2", "版权所有。\n\n\nAll rights reserved", "ok\nok"]
    found = by_id(line_dedup.repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    assert [(found[i].n_lines, found[i].repeated) for i in range(4)] == [(2, []), (3, [1]), (2, [0]), (2, [1])]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_edit_distance_band_and_segment_windows(most):
    def slow(a: str, b: str) -> int:
        row = [*range(len(b) + 1)]
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(most)
    for _ in range(2000):
        a = "".join(rng.choices("ab ", k=rng.randint(4, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            b[rng.randrange(len(b)) : rng.randrange(len(b)) + 1] = rng.choices("ab ", k=rng.randint(0, 2))
            b = b or ["a"]
        b = "".join(b)
        near = slow(a, b) <= most
        assert line_dedup.within(a, b, most) == near
        if near and min(len(a), len(b)) > most:
            short, long = sorted((a, b), key=len)
            listed = {(len(long), i, long[s : s + n]) for i, (s, n) in enumerate(line_dedup.segments(len(long), most))}
            assert listed & {(o, i, short[s : s + n]) for o, i, s, n in line_dedup.windows(len(short), most)}


def test_models_on_the_stored_tables(spark):
    """Held-out accuracy of both classifiers on the generated documents."""
    from seismart.llm import queries

    tables = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    langs = queries.document_languages(spark, tables).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    toxic = queries.toxic_documents(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in toxic.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] / (right[1, 1] + right.get((1, 0), 0)) > 0.85
    assert right[0, 0] / (right[0, 0] + right.get((0, 1), 0)) > 0.98

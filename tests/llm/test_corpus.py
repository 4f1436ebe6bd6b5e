"""Corpus operators against brute force on small tables with odd rows.  All texts are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from barsight.llm import exact_dedup, html, line_dedup, minhash, mixing, packing, passages, pii, quality, vectors
from barsight.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, score double"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 80, 300]))) for _ in range(60)]
    near = texts[5] + " one more word"
    texts += [None, "", " ", texts[1], texts[1], texts[2], near, "x " * 3000, texts[7][:500] + texts[8], "a\n\nb", "menu\na", "menu\nb", "menu\nc"]
    return [(i, t, None, [None, "b", "a", "é"][i % 4], "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(rows):
    return {r[0]: r[1] or "" for r in rows}


OPERATORS = [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, mixing.mix_sources, mixing.apply_mix,
    minhash.near_duplicates, minhash.drop_near_duplicates, packing.pack, pii.personal_data,
    line_dedup.drop_site_lines, passages.repeated_passages,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_golomb_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000)).astype(np.uint64)
    for low_bits in (20, 27, 35):
        coded = exact_dedup.golomb_encode(values, low_bits)
        assert (exact_dedup.golomb_decode(*coded, len(values), low_bits) == values).all()


def test_exact_duplicates(docs, rows):
    texts = texts_of(rows)
    last, count = {t: i for i, t in texts.items()}, Counter(texts.values())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {i: (last[t], count[t], last[t] == i) for i, t in texts.items()}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(last.values())


def test_source_mix(docs, rows):
    got = mixing.mix_sources(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts_of(rows).items()}
    assert {r.doc_id: r["size"] for r in got} == sizes
    assert all(r.taken <= 2 * r["size"] for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own) / 2 + 1
    assert sorted(got, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)


def test_near_duplicates(docs, rows):
    texts = texts_of(rows)
    got = {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()}
    first = {}
    for i, t in texts.items():
        first.setdefault(t, i)
    expected = {i: first[t] for i, t in texts.items()}
    expected[66] = 5
    assert got == expected


def test_near_duplicates_keep_shingles_of_compared_texts_only(spark, monkeypatch):
    kept = []

    def recorded(df, purpose, *options):
        table = saved(df, purpose, *options)
        if "units" in table.columns:
            kept.extend(r.id for r in table.select("id").collect())
        return table

    saved = minhash.saved
    monkeypatch.setattr(minhash, "saved", recorded)
    texts = [" ".join(f"w{n}x{k}" for k in range(40)) for n in range(30)]
    texts.append(texts[3] + " end")
    got = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {30}
    assert set(kept) == {3, 30}


@pytest.mark.parametrize(("paired", "block"), [(8, 256), (1, 40)])
def test_near_duplicates_among_texts_of_one_template(spark, monkeypatch, paired, block):
    monkeypatch.setattr(minhash, "PAIRED_TEXTS", paired)
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    draw = random.Random(6)

    def words(count):
        return [f"{draw.getrandbits(40):x}" for _ in range(count)]

    # Similarity is about 0.82 within a pair and 0.75 between pairs.
    template, made = words(750), []
    for _ in range(400):
        own = words(38)
        made += [" ".join(template + own + words(87)) for _ in range(2)]
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in minhash.near_duplicates(table).collect()}
    assert got == {i: i - i % 2 for i in range(800)}


def test_blocks_find_the_links_that_join_components(spark):
    # A chain of neighbours with similarity 0.82, of which the first 60 are one component already.
    texts = [(i, 0 if i < 60 else i, np.arange(i * 10, i * 10 + 100, dtype="<u4").tobytes()) for i in range(200)]
    texts += [(999, 999, np.arange(50_000, 50_100, dtype="<u4").tobytes())]
    sets = spark.createDataFrame([(i, c, bytearray(u)) for i, c, u in texts], "id long, component long, units binary")
    families = spark.createDataFrame([(i, 0) for i, _, _ in texts], "node long, component long")
    links = minhash.family_links(sets, families, 0.8).collect()
    assert {(min(r), max(r)) for r in links} == {(i, i + 1) for i in range(59, 199)}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 180)] + [(50, i) for i in range(1, 40)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 181)} | {i: 1 for i in [*range(1, 40), 50]}


def test_packing(docs, rows):
    tokenizer = Tokenizer.from_str(packing.read_vocabulary())
    got = packing.pack(docs, length=128).collect()
    for i, text in texts_of(rows).items():
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert sum((r.tokens for r in pieces), []) == tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in pieces)
    places = sorted(r.sequence_id * 128 + r.offset + k for r in got for k in range(r.length))
    assert places == list(range(len(places)))


def test_personal_data_patterns():
    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            found += [(m.start(), 1, m.end())] if all(int(p) < 256 for p in m[0].split(".")) else []
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            found += [(m.start(), 3, m.end())] if 9 <= len(pii.digits(m[0])) <= 15 else []
        return sorted(found)

    draw = random.Random(2)
    for _ in range(5000):
        text = "".join(draw.choices("a1@.- +b()9.25@0é", k=draw.randint(0, 40)))
        assert [s for s in pii.pattern_spans(text) if s[1] != 2] == plain(text)
    assert pii.pattern_spans("4111 1111-1111 1111") == [(0, 2, 19)]
    assert pii.pattern_spans("4111 1111-1111 1112") == []


def test_repeated_phone_is_found_without_its_country_code():
    texts = [f"call +1 (803) 555-{i:04} or {i} or 10.0.{i % 200}.7 again 10.0.{i % 200}.7 and +1 (803) 555-{i:04}" for i in range(200)]
    text = "call +1 (803) 555-5351 in 2023, later (803) 555-5351"
    added = pii.added_spans(text, pii.pattern_spans(text), pii.train(texts))
    assert [text[a:b] for a, _, b in added] == ["(803) 555-5351"]


@pytest.mark.parametrize("documents", [1, 6, 3000])
def test_repeated_phones_are_found_in_tables_of_any_size(spark, documents):
    # Made-up numbers.  The long number repeats as well, but is no card.
    texts = [
        f"In 2019 we sold {i} units of 9870157079875996. Call +1 803-555-{i:04}, part 9870157079875996, or (803) 555-{i:04}, room 12."
        for i in range(documents)
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    for i, text in enumerate(texts):
        spans = [s.split(":") for s in found[i].spans.split(",")]
        assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [("phone", f"+1 803-555-{i:04}"), ("phone", f"(803) 555-{i:04}")]
    assert sorted(pii.personal_data(docs.repartition(3)).collect()) == sorted(found.values())


def test_quality_on_held_out_texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    made = [(" ".join(w + "###" * (i % 2) for w in draw.choices(words, k=60)), 1 - i % 2) for i in range(400)]
    settings = quality.Settings(steps=60)
    odds, bias = quality.train([t for t, _ in made[:200]], [y for _, y in made[:200]], settings)
    scores = [odds[ids] @ shares + bias for ids, shares in (quality._document(t, settings, {}) for t, _ in made[200:])]
    assert np.mean([(s > 0) == y for s, (_, y) in zip(scores, made[200:], strict=True)]) > 0.95
    assert quality.train([], [], settings)[1] == 0


def test_main_text(spark):
    def page(i, body):
        return f"<html><head><title>t</title></head><body><div class='menu'>Home {i}</div><div id=main><h1>T&amp;{i}</h1>{body}</div><footer>f</footer></body></html>"

    pages = [(i, f"http://h.example/{i}", page(i, f"<p>one  {i}<b>x</b><p>two<script>var a='<p>'</script>")) for i in range(6)]
    pages += [(7, None, None), (8, "http://h.example/8", ""), (9, "x", "<p>plain")]
    got = {r.page_id: r.text for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T&{i}\n\none {i}x\n\ntwo" for i in range(6)} | {7: "", 8: "", 9: "plain"}


def test_main_text_keeps_what_stands_beside_the_largest_element():
    def page(i, inner):
        return f"<div class=menu>Home {i}</div><div class=legal>All rights reserved</div>{inner}"

    flat = [page(i, f"<article><h1>title {i}</h1><p>lead {i}</p><div class=body><p>{f'long {i} ' * 30}</p></div></article>") for i in range(4)]
    path, template = html.induce(flat)
    assert html.extract(flat[1], path, frozenset(template)) == "title 1\n\nlead 1\n\n" + ("long 1 " * 30).strip()
    parts = [page(i, f"<section><p>short {i}</p></section><section><p>{f'long {i} ' * 30}</p></section>") for i in range(4)]
    path, template = html.induce(parts)
    assert html.extract(parts[2], path, frozenset(template)) == "short 2\n\n" + ("long 2 " * 30).strip()


def test_main_text_learns_from_every_page_of_a_host(spark):
    # A rare layout shares the teaser box that holds the article elsewhere; a notice stands beside many blocks.
    def page(i):
        lines = "".join(f"<div>line {i} {j}</div>" for j in range(150))
        story = f"<div class=story><p>story {i}</p></div>" if i == 17 else ""
        return f"<div class=top><div>Open all week</div></div><div class=box>{lines}<div>We use your data</div></div>{story}"

    pages = [(i, f"http://h.example/{i}", page(i)) for i in range(40)]
    pages += [(100 + i, "http://copy.example/", "<div>the only page</div>") for i in range(5)]
    got = {r.page_id: r.text for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {i: "\n\n".join(f"line {i} {j}" for j in range(150)) for i in range(40)}
    want[17] += "\n\nstory 17"
    assert got == want | {100 + i: "the only page" for i in range(5)}


def test_site_lines(docs, rows):
    sites = dict.fromkeys(texts_of(rows), "clash")
    lines = {i: t.split("\n") for i, t in texts_of(rows).items()}
    texts = {(sites[i], t) for i, t in texts_of(rows).items()}
    pages = Counter(site for site, _ in texts)
    holding = Counter((site, line) for site, t in texts for line in {x.strip(" ") for x in t.split("\n")})
    got = {r.doc_id: r.text for r in line_dedup.drop_site_lines(docs, site_col="keep_id", max_share=0.03, least=2).collect()}

    def stays(i, line):
        n = holding[sites[i], line.strip(" ")]
        return not line.strip(" ") or n < 2 or n <= 0.03 * pages[sites[i]]

    assert got == {i: "\n".join(x for x in own if stays(i, x)) for i, own in lines.items()}
    assert any(got[i] != t for i, t in texts_of(rows).items())


def test_site_lines_drops_notices_and_keeps_ordinary_lines(spark):
    made = [(i, f"own {i}\nordinary {i // 2}" + "\nAll rights reserved" * (i % 50 == 0), "site") for i in range(400)]
    got = line_dedup.drop_site_lines(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"own {i}\nordinary {i // 2}" for i in range(400)}


def test_site_lines_keeps_articles_that_have_copies(spark):
    article = "\n".join(f"sentence {i} of the article" for i in range(20))
    made = [(i, f"own {i}\nAll rights reserved", "site") for i in range(197)] + [(i, article, "site") for i in range(197, 200)]
    got = line_dedup.drop_site_lines(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"own {i}" for i in range(197)} | dict.fromkeys(range(197, 200), article)
    assert {r.site_documents for r in got} == {200}


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    draw = np.random.default_rng(7)
    made = draw.normal(size=(300, 16))
    made[200:] = made[draw.integers(0, 20, 100)] + draw.normal(size=(100, 16)) * 0.05
    made[7] = made[3]
    table = [(i, v.tolist()) for i, v in enumerate(made)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    expected = {i: int(n) - 1 for i, n in enumerate(close.sum(axis=1))} | dict.fromkeys(range(900, 904), 0)
    got = {r.vec_id: r.n_links for r in vectors.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    assert got.keys() == expected.keys()
    assert sum(got.values()) >= 0.99 * sum(expected.values())
    assert all(got[i] <= expected[i] for i in got)


def test_links_in_a_dense_group(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_PIVOT", 5)
    draw = np.random.default_rng(8)
    made = draw.normal(size=(3000, 64))
    made[:1000] = made[0] + draw.normal(size=(1000, 64)) * 0.1
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    got = vectors.similar_vectors(table).collect()
    assert sum(r.n_links for r in got) >= 0.99 * expected.sum()
    assert all(r.n_links <= expected[r.vec_id] for r in got)
    assert {r.component_id for r in got if r.vec_id < 1000} == {0}


@pytest.mark.parametrize("tile", [1000, 1])
def test_repeated_passages(docs, rows, monkeypatch, tile):
    monkeypatch.setattr(passages, "TILE", tile)
    bodies = {i: t.encode() for i, t in texts_of(rows).items()}
    windows = Counter(b[w : w + 400] for b in bodies.values() for w in range(len(b) - 399))
    for r in passages.repeated_passages(docs).collect():
        body, gone = bodies[r.doc_id], set()
        for w in range(len(body) - 399):
            if windows[body[w : w + 400]] > 1:
                gone.update(range(w, w + 400))
        kept = bytes(c for k, c in enumerate(body) if k not in gone)
        assert (r.n_removed, r.kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())

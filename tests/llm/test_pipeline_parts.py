"""Every operator against a plain statement of what it should find, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm import components, digest, exact, language, licenses, mixing, packing, pages, passages, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long, keep_id string"


def _prose(seed: int, words: int) -> str:
    """Invented words, made up for the test."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeioulrnst") for _ in range(rnd.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = _prose(1, 120)
    found = [
        (1, base), (2, base.upper()), (3, base), (4, base + " end"), (5, None), (6, ""), (7, " \n\t"), (8, "one"), (9, "É é"),
        (10, "é é"), (11, _prose(2, 9000)), (12, _prose(3, 40)), (12, _prose(3, 40)), (None, _prose(4, 30)), (None, None),
    ]
    return found + [(100 + i, _prose(50 + i, 60)) for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{n % 3}" if n % 5 else None, None, 7, "clash") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(spark, empty):
    page = spark.createDataFrame([], "page_id long, url string, html string")
    model = language.TextModel(["de", "en"], np.zeros((language.GRAMS, 2), dtype=np.float32))
    results = [
        exact.deduplicate(empty), exact.distinct_documents(empty), simhash.near_duplicates(empty), simhash.one_per_group(empty),
        mixing.mix(empty), mixing.mixed_documents(empty), packing.pack_documents(empty, packing.read_tokenizer()),
        quality.judge(empty), quality.good_documents(empty), passages.shared_passages(empty), licenses.find_licenses(empty),
        language.identify_documents(empty, model), language.identify_pages(page, model), pages.extract_pages(page),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def _lower(text):
    return (text or "").encode().lower()


def test_exact_groups_match_a_plain_grouping(docs, texts):
    got = exact.deduplicate(docs).collect()
    groups: dict[bytes, list] = {}
    for doc_id, text in texts:
        groups.setdefault(_lower(text), []).append(doc_id)
    want = [
        (i, max((x for x in groups[_lower(t)] if x is not None), default=None), len(groups[_lower(t)]), hashlib.sha256(_lower(t)).hexdigest())
        for i, t in texts
    ]
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=key) == sorted(want, key=key)


def test_distinct_documents_keep_one_row_per_text(docs, texts):
    kept = exact.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(_lower(r.text) for r in kept.collect()) == sorted({_lower(t) for _, t in texts})


def test_a_later_batch_yields_to_the_index_and_reruns_agree(spark, scratch_dir):
    first = spark.createDataFrame([(5, "a"), (6, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(9, "A"), (8, "c")], "doc_id long, text string")
    path = f"{scratch_dir}/index"
    exact.deduplicate(first, path, 4).collect()
    answers = [sorted((r.doc_id, r.keep_id, r.kept) for r in exact.deduplicate(second, path, 4).collect()) for _ in range(2)]
    assert answers == [[(8, 8, True), (9, 5, False)]] * 2


def _plain_simhash(text) -> int:
    words = _lower(text).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    base = _prose(7, 400).split()
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1 :])) for i in range(1, 60)] + [(100, None), (101, ""), (102, _prose(8, 50))]
    prints = {i: _plain_simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_every_pair_of_bits_lies_outside_some_mask():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a, 64))


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_packing_round_trip_and_limits(docs, texts):
    encoder = packing.WordEncoder(packing.read_tokenizer())
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=50)
    rows = packing.pack_documents(docs.where("doc_id <> 12"), packing.read_tokenizer(), limits).collect()
    ids = {i: encoder.encode(t or "") + (2).to_bytes(4, "little") for i, t in texts if i not in (12, None)}
    for i, whole in ids.items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(whole) // 4
            assert r.ids_crc32 == zlib.crc32(whole[4 * at : 4 * (at + r.length)])
            at += r.length
        assert 4 * at == len(whole)
    for s in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
        assert len(pieces) <= 3 and sum(p.length for p in pieces) <= 64 and sum(p.loss_tokens for p in pieces) <= 50


def test_uncut_examples_stay_whole():
    examples = [packing.Example(i, bytes(4 * n), prompt=n // 2) for i, n in enumerate([30, 50, 20, 64, 10, 200, 5])]
    sequences = list(packing.pack(iter(examples), packing.Limits(64, 8, 64), cut=False))
    assert all(n == e.total for s in sequences for e, _, n in s if e.total <= 64)
    assert sum(n for s in sequences for _, _, n in s) == 379


def test_word_cache_gives_the_tokenizers_ids():
    encoder = packing.WordEncoder(packing.read_tokenizer())
    odd = ["", "It's I'M a.b, ...,", "ΑΣ ΟΔΟΣ. É", "<|endoftext|> <|ENDOFTEXT|>", "a\tb\x0bc\r\n", "日本語。 12,345.", "é É."]
    for text in odd:
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, None: 200}
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, None: 1.0}
    want, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-6:
        free = {s for s in sizes if want[s] < 3 * sizes[s] - 1e-9}
        total = sum(weights[s] for s in free)
        for s in free:
            want[s] += left * weights[s] / total
        left = sum(max(0.0, want[s] - 3 * sizes[s]) for s in sizes)
        want = {s: min(want[s], 3 * sizes[s]) for s in sizes}
    size = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weight = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = {r.source: r.target for r in mixing.source_targets(size, weight).collect()}
    assert got == pytest.approx(want)


def test_mix_nears_its_targets_and_agrees_with_its_documents(spark):
    rows = [(i, _prose(i, 5 + i * 7 % 90), f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    by_source = taken.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.03).all()
    assert (taken["taken"] <= 3 * taken["size"]).all()
    copies = {r["doc_id"]: r["count"] for r in mixing.mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert copies == {i: n for i, n in zip(taken["doc_id"], taken["copies"]) if n}


def test_classifier_agrees_with_held_out_labels(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge(docs).join(labels, "doc_id").toPandas()
    assert judged[judged["quality"] == 1]["kept"].mean() > 0.97
    assert judged[judged["quality"] == 0]["kept"].mean() < 0.15


def test_shared_passages_are_found_and_cut(spark):
    shared = _prose(9, 80)
    rows = [(i, f"{_prose(20 + i, 50 + i)} {shared} {_prose(40 + i, 30)}") for i in range(6)] + [(50, _prose(99, 300)), (51, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.shared_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(i, 0) for i in range(1, 6)}
    rest = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert rest[0] == rows[0][1] and rest[50] == rows[-2][1] and rest[51] is None
    assert all(len(rest[i]) < len(rows[i][1]) - 300 and rest[i].startswith(_prose(20 + i, 50 + i)) for i in range(1, 6))


def test_passages_reach_to_the_edges_of_the_copy(spark):
    rows = []
    for i in range(100):
        shared = f"<{_prose(500 + i, 60)[:126]}>"
        rows += [(2 * i, f"{_prose(i, 40)}A{shared}B{_prose(100 + i, 40)}"), (2 * i + 1, f"{_prose(200 + i, 30)}É{shared}é{_prose(300 + i, 30)}")]
    found = {r.doc_id: r for r in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = {i: t.encode() for i, t in rows}
    got = {i: texts[i][r.start : r.start + r.length] for i, r in found.items()}
    assert all(t[:1] == b"<" and t[-1:] == b">" and len(t) == 128 and found[i].first_doc_id == i - 1 for i, t in got.items())
    assert set(got) == set(range(1, 200, 2))
    for own, held, side, n in [("é<", "è<", 1, 0), ("xé", "xè", 1, 1), ("xé", "xéa", 1, 3)]:
        assert passages._agreeing(own.encode(), held.encode(), side) == n
    assert passages._agreeing("éx".encode()[::-1], "©x".encode()[::-1], 0) == 1  # their last bytes are alike


def test_chunks_resist_insertions():
    text = _prose(5, 500).encode()

    def cut(text: bytes) -> set[bytes]:
        ends = passages.chunk_ends(np.frombuffer(text, np.uint8), passages.cut_window(128))
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    assert len(cut(text) - cut(b"inserted " + text)) <= 2
    assert len(cut(b"-" * 5000)) < 10 and len(cut(b"=-" * 5000)) < 10  # not at every repeat


def test_digest_likeness(spark):
    text = _prose(1, 400)
    rows = spark.createDataFrame([(text, text), (text, text[:2000] + _prose(2, 60)), (text, _prose(3, 400)), (None, "")], "a string, b string")
    a, b = digest.fingerprint(F.col("a")), digest.fingerprint(F.col("b"))
    same, edited, other, blank = (r[0] for r in rows.select(digest.likeness(a, b)).collect())
    assert same == blank == 1 and 1 > edited > other > 0


def test_short_texts_have_fingerprints_of_their_own():
    short = ["", "a", "b", "ab", "ba", "abc", "cab", "one", "two", "four", "five", "nine byte", "nice byte"]
    assert len({digest.fingerprint_text(t.encode()) for t in short}) == len(short)


def test_license_notices(spark):
    rows = [
        (1, _prose(1, 900) + "\nLicensed under CC BY-NC 4.0. " + _prose(2, 50)),
        (2, licenses.NOTICES["MIT"][2].replace("free of charge", "without charge") + " " + licenses.NOTICES["ISC"][0]),
        (3, "This text is about the MIT licence and nothing else"), (4, None), (None, "released   UNDER the mit license"),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "CC-BY-NC-4.0"), (2, "MIT"), (2, "ISC"), (None, "MIT")}


def test_license_notices_of_few_words(spark):
    rows = [(1, _prose(1, 300) + " All rights reserved. " + _prose(2, 9)), (2, "all RIGHTS reserved"), (3, "all rights are reserved"), (4, "Copyleft!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == {(i, "LicenseRef-All-Rights-Reserved") for i in (1, 2)}
    own = spark.createDataFrame([("one", "copyleft"), ("four", "all rights are reserved"), ("none", "--")], "license string, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs, own).collect()} == {(3, "four"), (4, "one")}


def test_page_layout():
    html = (
        "<head><title>x</title><style>.no{display:none}</style></head>Hi <b>you</b>, all<p>one<p>two<ul><li>a<li>b<ol><li>c</ol></ul>"
        "<div class=no>secret</div><div hidden>h</div><table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>x &lt; y<br>z"
    )
    want = "Hi you, all\n\none\n\ntwo\n\n- a\n- b\n\n  1. c\n\nName       Qty\napple pie  3\n\nx < y\nz"
    assert pages.page_text(html) == want
    assert [pages.page_text(h) for h in (None, "", "<script>x", "<![x <!a <", "<div>" * 3000 + "deep")][-1] == "deep"


def test_hidden_text_stays_hidden_at_any_depth():
    deep = "<div>" * 5000
    hidden = "<script>x()</script><style>.gone{display:none}</style><p hidden>a</p><div class=gone><b>b</b></div>"
    assert pages.page_text(f"{deep}{hidden}<p>one<p>two <b>three</b><table><td>4<td>5</table>") == "one\n\ntwo three\n\n4 5"
    assert pages.page_text(f"<div class=gone>{deep}c{'</div>' * 5001}{hidden}end") == "end"


def test_preformatted_text_keeps_its_lines():
    assert pages.page_text("<pre>\na<br>  b\n<script>x</script><i hidden>y</i><div>c</div>d</pre>") == "a\n  b\nc\nd"


def test_cells_over_several_columns_or_rows_keep_the_others_aligned():
    page = "<table><tr><th rowspan=2>Fruit<th colspan=2>Sold in<th>Note<tr><th>May<th>June<th>-<tr><td>pear<td>10<td>200<td>ok</table>"
    assert pages.page_text(page) == "Fruit  Sold in    Note\n       May  June  -\npear   10   200   ok"
    group = "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c</tbody><tbody><tr><td>d<td>e</table>"
    assert pages.page_text(group) == "a  b\n   c\nd  e"


def test_a_long_cell_moves_no_column():
    long = "word " * 30
    assert pages.page_text(f"<table><tr><td>ab<td>x<tr><td>{long}<td>y</table>") == f"ab  x\n{long.strip()}\n    y"


def test_tables_keep_all_their_text():
    want = "Name  Qty\npear  3"
    assert pages.page_text("<table><thead><th>Name<th>Qty</thead><tbody><td>pear<td>3</table>") == want
    assert pages.page_text("<table><td>Name<td>Qty<tr><form><td>pear</td><td>3</td></form></tr></table>") == want
    assert pages.page_text("<table><tr>loose<b> text</b><td>Name<td>Qty</tr><tbody><p>more</p><tr><div><td>pear<td>3</table>end") == (
        f"loose text\n\nmore\n\n{want}\n\nend"
    )
    assert pages.page_text("<table><tr><td>a<table><td>b</table>c<td>d</table>") == "a b c  d"


def test_style_rules_count_only_where_they_hold():
    page = lambda css, attrs="": pages.page_text(f"<style{attrs}>{css}</style><p class=x>text")
    hide = ".x{display:none}"
    shown = ["print", "(max-width:600px)", "screen and (max-width: 40em)", "not all", "(width < 600px)", "(400px <= width <= 700px)", "(unheard-of: 1)"]
    assert [page(f"@media {media}{{{hide}}}") for media in shown] == ["text"] * len(shown)
    hidden = ["screen", "print, screen", "only screen and (min-width:600px)", "not print", "(width >= 600px)", "(orientation: landscape)"]
    assert [page(f"p{{color:red}}@media {media}{{.y{{top:0}}{hide}}}") for media in hidden] == [""] * len(hidden)
    assert page(hide, " media=print") == page(hide + "@media(min-width:600px){.x{display:block}}") == "text"
    assert page("@import 'a.css';/* { */" + hide) == page("@media print{.y{top:0}}" + hide) == ""


def test_pages_without_the_tags_around_their_body():
    assert pages.page_text("<html><head><title>T</title><meta name=a><p>Hello") == "Hello"
    assert pages.page_text("<head>\n<style>p{}</style>\nHello <b>you</b>") == "Hello you"


def test_drawings_and_formulas_show_their_text():
    assert pages.page_text("<p>a <svg/>b</p>") == "a b"
    assert pages.page_text("<svg><title>t</title><defs/><desc>d</desc><path/><text>Sales</text><text>Costs</text></svg>") == "Sales\nCosts"
    assert pages.page_text("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>.") == "So x=2."


def test_host_and_markup_decide_where_the_text_is_silent(spark, mid_dir):
    model = language.train_text_model(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    german = [r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang = 'de' and n_chars > 300").limit(12).collect()]
    rows = [(i, "http://a.example.de/x", f"<html lang=de><body>{t}") for i, t in enumerate(german)]
    rows += [(50, "http://a.example.de/y", "<html><body>12"), (51, None, None), (52, "not a url", "<p>7")]
    found = {r.page_id: r.language for r in language.identify_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert found[50] == "de" and set(found) == {r[0] for r in rows}


def test_rare_languages_stay_in_the_model(spark):
    rows = [(i, _prose(i, 5), "rare" if i % 100 == 0 else "common") for i in range(400)]
    model = language.train_text_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), training_rows=4)
    assert model.languages == ["common", "rare"]

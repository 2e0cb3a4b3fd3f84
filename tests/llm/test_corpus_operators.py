"""The corpus operators on small rows made up for the tests, with nulls, repeats, ties and clashing column names."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadwright.llm import archive, language, licenses, line_rules, minhash, mixing, packing, quality, urls, vectors
from loadwright.llm.components import connected_components
from loadwright.llm.storage import Workspace
from loadwright.llm.words import slices

DOCS = "doc_id long, text string, lang string, source string, n_words int, size int, row string"
TEXTS = st.lists(st.text(alphabet="ab é#\n\t\r|x", max_size=60) | st.none(), min_size=1, max_size=6)


def documents(spark, texts, sources=None):
    """Rows whose extra columns bear the names that the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, 7, 8, "own") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


def prose(seed, words=60, letters="abcdefghij"):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(words))


@settings(deadline=None)  # the first call builds a table
@given(TEXTS)
def test_words_match_a_plain_split(texts):
    for budget in (1, 1 << 20):
        found = []
        for part in slices(pa.array(texts, pa.string()), budget):
            words = part.words()
            found += [[bytes(part.data[a:b]) for a, b in zip(words.starts[words.text == i], words.ends[words.text == i], strict=True)] for i in range(part.count)]
        assert found == [(t or "").encode().split() for t in texts]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]


@settings(max_examples=200)
@given(TEXTS)
def test_measures_match_plain_counts(texts):
    texts = [*texts, "a b c d e f g h " * 3]
    for part in slices(pa.array(texts, pa.string())):
        found = [column.to_pylist() for column in line_rules.measure(part)[:5]]
    assert [list(row) for row in zip(*found, strict=True)] == [plain_measures(t) for t in texts]


def test_a_text_of_many_blocks_is_measured_like_a_short_one():
    text = "\n".join(prose(i % 5000, 9) for i in range(70_000)) + " é" + "x" * 3_000_000
    part = next(slices(pa.array([text])))
    assert [column[0].as_py() for column in line_rules.measure(part)[:5]] == plain_measures(text)
    words = part.words()
    again = next(slices(pa.array([text[:3000]]))).words()
    assert np.array_equal(words.hashes[: len(again.hashes) - 1], again.hashes[:-1])
    ranges = part.range_hashes(words.starts, words.ends)
    assert np.array_equal(ranges, words.hashes)


def test_features_do_not_depend_on_the_blocks_they_are_counted_in(monkeypatch):
    part = next(slices(pa.array([prose(1, 900), None, "a", prose(2, 5), prose(3, 400)])))
    whole = [*quality.passages(part), language.features(part)]
    monkeypatch.setattr(quality, "SLICE_BYTES", 100)
    monkeypatch.setattr(language, "SLICE_BYTES", 100)
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(whole, [*quality.passages(part), language.features(part)], strict=True))


def test_lines_that_a_host_repeats_are_removed(spark):
    footer = prose(777, 50)
    texts = [f"{prose(i)}\n{footer}" for i in range(14)] + [f"{prose(99, 3)}\n{footer}", None, ""]
    cleaned = {r.doc_id: r for r in line_rules.clean_documents(documents(spark, texts)).collect()}
    assert set(cleaned) >= set(range(14))
    kept = [i for i, r in cleaned.items() if footer in r.text]
    assert len(kept) == 1 and (14 not in cleaned or kept == [14])  # one document keeps the line; one with little else is depleted
    assert all(cleaned[i].text == prose(i) for i in range(14) if i not in kept)
    assert line_rules.clean_documents(documents(spark, texts).limit(0)).count() == 0


def test_which_document_keeps_a_line_does_not_depend_on_the_order_of_rows(spark):
    docs = documents(spark, [f"{prose(i)}\n{prose(777, 50)}" for i in range(30)])
    one, other = ({(r.doc_id, r.text) for r in line_rules.clean_documents(x).collect()} for x in (docs.coalesce(1), docs.orderBy(F.desc("doc_id")).repartition(7)))
    assert one == other and len(one) == 30


def test_long_lines_are_removed_from_large_hosts_too(spark):
    footer, short = prose(777, 9), prose(778, 3)
    texts = [prose(i) + (f"\n{footer}\n{short}" if i < 12 else "") for i in range(300)]
    cleaned = {r.doc_id: r.text for r in line_rules.clean_documents(documents(spark, texts)).collect()}
    kept = [i for i in range(12) if footer in cleaned[i]]
    assert len(kept) == 1 and cleaned == {i: t if i in kept else t.replace(f"\n{footer}", "") for i, t in enumerate(texts)}


def test_components_match_a_search(spark):
    chance = random.Random(3)
    edges = [(chance.randrange(60), chance.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)] + [(5, None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test"))
    label = {x: x for edge in edges[:-1] for x in edge}
    for _ in label:
        for a, b in edges[:-1]:
            label[a] = label[b] = min(label[a], label[b])
    assert {r.node: r.component for r in found.collect()} == label


def test_near_duplicates_match_all_pairs(spark):
    chance = random.Random(5)
    texts = []
    for family in range(12):
        words = prose(family, chance.randint(5, 80)).split()
        for _ in range(5):
            texts.append(" ".join(w.upper() if chance.random() < 0.2 else w for w in words))
            words[chance.randrange(len(words))] = "changed"
    texts += [None, "", " \n", "one two", "ONE two", "one two three"]
    docs = documents(spark, texts)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))})
    group = list(range(len(texts)))
    for _ in group:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in minhash.near_duplicates(docs.union(docs.limit(3))).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = minhash.drop_near_duplicates(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_bands_lose_no_link(spark):
    """With one neighbour a class, most links of a dense group are found only by comparing whole bands."""
    chance = random.Random(3)
    texts = []
    for family in range(3):
        words = prose(family, 60).split()
        for _ in range(60):
            copy = list(words)
            for at in chance.sample(range(60), family):
                copy[at] = f"{at}x{chance.randrange(40)}"
            texts.append(" ".join(copy))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    edges = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "expected")).collect()}
    found = minhash.near_duplicates(documents(spark, texts), neighbours=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: expected.get(i, i) for i in range(len(texts))}


def test_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 50, 1.0), ("z", 0, 5.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 130 * 2 / 3, None: 130 / 3, "z": 0})


def test_the_mix_comes_near_its_targets(spark):
    chance = random.Random(9)
    texts = [prose(i, chance.randint(1, 40)) for i in range(900)] + [None, ""]
    docs = documents(spark, texts, [chance.choice(["a", "b", "é", None]) for _ in texts])
    mixed = lambda: mixing.mix_documents(docs, (5, 2, 1), ["doc_id", "source"]).collect()
    rows = mixed()
    assert sorted((r.row.doc_id, r.copies) for r in rows) == sorted((r.row.doc_id, r.copies) for r in mixed())
    for source in ("a", "b", "é", None):
        own = [r for r in rows if r.row.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 20
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs, (5, 2, 1)).collect())
    assert copies == Counter({r.row.doc_id: r.copies for r in rows if r.copies})
    assert mixing.mixed_documents(docs.limit(0), (5, 2, 1)).count() == 0


def test_small_sources_with_some_long_documents_come_near_their_targets(spark):
    chance = random.Random(2)
    rows = [(s * 100 + i, "w " * int(chance.lognormvariate(5, 1.2) + 1), f"s{s:02d}") for s in range(24) for i in range(50)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5, 2, 1), ["doc_id", "source"]).collect()
    for source in {r.row.source for r in mixed}:
        own = [r for r in mixed if r.row.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= sorted(r.size for r in own)[25]


def test_sources_of_many_blocks_are_rounded_without_loss(spark):
    items = spark.range(3000).selectExpr("'a' source", "id key", "double(1 + id * id % 97) weight", "0.3D part", "3000L documents")
    rows = mixing.round_parts(items, Workspace(spark, "test")).collect()
    weights = {i: 1 + i * i % 97 for i in range(3000)}
    assert sorted(r.key for r in rows) == list(range(3000))
    assert abs(sum(weights[r.key] for r in rows if r.up) - 0.3 * sum(weights.values())) <= 49
    # Documents of every length rise about as often as their part says; the smaller the blocks, the more the short ones stray.
    assert all(abs(np.mean([r.up for r in rows if weights[r.key] // 33 == third]) - 0.3) < 0.06 for third in range(3))


def test_long_runs_of_blanks_are_tokenized():
    own, plain = packing.Tokenizer(packing.default_tokenizer()), Tokenizer.from_file(packing.default_tokenizer())
    for blanks in (" " * 150_001, "\n" * 150_000 + " ", " \n\t\u3000" * 40_000):
        for text in (blanks, f"a{blanks}b", f"{blanks}<|endoftext|>{blanks}!", f"a {blanks[:-1]}\nb"):
            assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(own.encode(" " * 2_000_000 + "a")) > 1


def test_packing_keeps_every_token(spark):
    texts = [prose(i, random.Random(i).randint(1, 900)) for i in range(40)] + [None, "", "é <|endoftext|>  \n\n  x", "see <|endoftext|> here", "y" * 5000]
    packed = packing.pack_documents(documents(spark, texts), ["doc_id"])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    rows = packed.collect()
    for r in rows:
        part = ids[r.row.doc_id][r.start : r.start + r.length]
        assert r.ids == part and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r.length == 1024 or r.piece == 0
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for sequence in packing.sequences(packed).collect():
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence.sequence_id)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False)) and len(sequence.ids) <= 1024
    assert packing.pack_documents(documents(spark, texts).limit(0), ["doc_id"]).count() == 0


def test_underfull_sequences_are_merged_up_the_tree(spark):
    lengths = np.random.default_rng(2).integers(1, 1024, 3000).tolist()
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    rows = packing.pack_items(items, Workspace(spark, "test"), group_items=150).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.bin, []).append((r.place, lengths[r.item]))
    assert sorted(r.item for r in rows) == list(range(3000))
    for own in bins.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert ends[-1] <= 1024 and [p for p, _ in sorted(own)] == [0, *ends[:-1]]
    # Groups of 150 pieces are far smaller than in use; the merges must make up for most of that.
    assert len(bins) <= 1.05 * sum(lengths) / 1024


def test_quality_is_learned_from_one_bad_passage(spark):
    shout = " ".join(f"{w.upper()}!!" for w in prose(1, 70).split())
    texts = [prose(i, 200) + (f" {shout} " if i % 3 == 0 else " ") + prose(-i, 200) for i in range(240)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    model = quality.train_on(docs, labels, F.col("doc_id") < 160)
    scores = {r.row.doc_id: r.score for r in quality.score_documents(docs, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and scores[240] == scores[241]
    assert quality.train_on(docs, labels.limit(0), F.lit(True)) is None


def test_long_texts_are_scored_in_passages_of_the_same_size():
    bad = "BUY NOW!! " * 51 + "\n "
    part = next(slices(pa.array([bad, ("word " * 102 + "\n ") * 300 + bad])))
    features, owner = quality.passages(part)
    assert np.bincount(owner).tolist() == [1, 301]
    assert np.array_equal(features[0], features[-1])


def test_languages_are_told_apart_on_unseen_texts(spark):
    letters = {"en": "thewasnio", "de": "dieundschr", "fr": "éaulesqut", "es": "ñoslaseyr"}
    rows = [(i, prose(i, 40, letters[lang]), lang) for i, lang in enumerate([*letters] * 40)] + [(900, None, "en"), (901, "12 !", "de"), (902, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on(docs, F.col("doc_id") < 100)
    found = {r.row.doc_id: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[100:160]]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred in letters


def test_blocks_follow_links_and_give_way_to_allow_rules(spark):
    rules = [urls.Rule("block", "bad.test"), urls.Rule("allow", "bad.test", "/fine/"), urls.Rule("allow", "good.test")]
    canonical = "<html><link rel='canonical' href='https://bad.test/a'></html>"
    pages = [
        (1, "https://Alias.test/x#top", canonical),
        (2, "https://second.test/y", "<meta http-equiv=refresh content='0; url=https://alias.test/x'>"),
        (3, "https://www.bad.test/fine/z", None),
        (4, "https://good.test/", canonical.replace("/a", "/b")),
        (5, "https://third.test/q", "<p>canonical</p>"),
        (6, None, canonical),
        (7, "https://fourth.test/", canonical.replace("/a", "/b")),
        (8, "https://fifth.test/", None),
        (9, "https://www.bad.test/list?a=1&b=2", None),
        (10, "https://sixth.test/en/x", "<link rel=canonical href='../de/y?a=1&amp;b=2'>"),
        (11, "https://sixth.test/de/y?a=1&b=2", canonical),
        (12, "https://sixth.test/de/z", "<link rel=canonical href='y?a=1&amp;b=2'>"),
    ]
    redirects = spark.createDataFrame([("https://fifth.test/", "https://second.test/y")], "a string, b string")
    judged = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, ["page_id"], redirects)
    found = {r.row.page_id: r.verdict for r in judged.collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "block", 9: "block", 10: "block", 11: "block", 12: "block"}


def test_verdicts_match_a_search_over_random_links(spark):
    chance = random.Random(8)
    hosts = ["bad.test", "www.bad.test", "good.test", *(f"h{i}.test" for i in range(40))]
    rules = [urls.Rule("block", "bad.test"), urls.Rule("allow", "www.bad.test", "/1"), urls.Rule("allow", "good.test")]
    pages = [f"https://{host}/{i}" for host in hosts for i in range(3)]
    links = [tuple(chance.sample(pages, 2)) for _ in range(45)]
    own = {p: "allow" if "good" in p or "www.bad.test/1" in p else "block" if "bad" in p else None for p in pages}
    expected = {}
    for page in pages:
        reached = {page}
        for _ in pages:
            reached |= {b for link in links for b in link if reached & set(link)}
        expected[page] = own[page] or ("block" if "block" in map(own.get, reached) else "allow")
    rows = spark.createDataFrame([(p, None, 1) for p in pages], "url string, html string, host int")
    found = urls.judge_pages(rows, rules, ["url"], spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.row.url: r.verdict for r in found} == expected
    assert urls.judge_pages(rows.limit(0), rules, ["url"]).count() == 0


def test_vector_search_against_brute_force(spark):
    chance = np.random.default_rng(4)
    points = chance.normal(size=(12, 16))[chance.integers(0, 12, 1500)] + 0.4 * chance.normal(size=(1500, 16))
    points[100:160] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    found = vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    hits = total = 0
    for q in range(0, 1500, 20):
        products = (points * points[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -products)) if i != q][:20]
        own = sorted((r.rank, r.id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 21)) and np.allclose([r[2] for r in own], products[[r[1] for r in own]])
        hits, total = hits + len({r[1] for r in own} & set(best)), total + 20
        if q == 100:
            assert [r[1] for r in own] == best  # equal vectors: ties go to the smaller id
    assert hits / total >= 0.9 and all(r.query_id < 1500 for r in found)


def test_archives_return_what_was_written(spark, scratch_dir):
    body = "<p>é" + "x" * 2000
    pages = [(3, "https://a.test/", body), (9, "https://b.test/", body), (4, None, None), (5, "https://c.test/", "short"), (6, "u", "short"), (9, "https://b.test/", body)]
    pages = spark.createDataFrame(pages + [(i, "https://d.test/", prose(i, 300)) for i in range(20, 60)], "page_id long, url string, html string")
    sums = []
    for name, partitions in (("one", 2), ("two", 7)):
        manifest = archive.write_archives(pages.repartition(partitions), f"file://{scratch_dir}/{name}", shard_bytes=20_000, file_bytes=5_000)
        sums.append(archive.crc_of_files(manifest))
        assert manifest.count() > 3 and manifest.agg(F.sum("records")).first()[0] == 46
    assert sums[0] == sums[1]
    rows = archive.read_archives(spark, f"file://{scratch_dir}/one").collect()
    assert len(rows) == 46
    found = {r.page_id: r for r in rows}
    assert (found[3].record_type, found[3].refers_to, found[3].payload_bytes) == ("revisit", 9, len(body.encode()))
    assert found[9].payload == body and found[4].payload == "" and found[5].record_type == found[6].record_type == "response"
    assert found[30].payload == prose(30, 300)
    archive.write_archives(pages.limit(0), f"file://{scratch_dir}/none")
    assert archive.read_archives(spark, f"file://{scratch_dir}/none").count() == 0


def test_licence_statements_are_named(spark):
    texts = [f"{prose(i)}\n{prose(i + 500)}" for i in range(60)]
    texts += [f"{prose(1)}\nReleased under the MIT License.\n{prose(2)}", "Licensed under the Apache License, Version 2.0.", "My driving license is lost.", None, ""]
    found = {r.row.doc_id: (r.paragraph, r.family) for r in licenses.find_licenses(documents(spark, texts), ["doc_id"]).collect()}
    assert found == {60: (1, "mit"), 61: (0, "apache-2.0")}


def test_licence_families_that_share_most_words_are_told_apart(spark):
    named = {
        "Distributed under the GNU Lesser General Public License, version 3.": "lgpl",
        "Released under the GNU Affero General Public License, version 3.": "agpl",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under the Apache License, Version 1.1.": "apache-1.1",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "This project is not licensed under the terms of the MIT license.": None,
        "All rights reserved seats were sold.": None,
        "Copyright by the makers. All rights reserved.": "all-rights-reserved",
    }
    found = {r.row.doc_id: r.family for r in licenses.find_licenses(documents(spark, list(named)), ["doc_id"]).collect()}
    assert [found.get(i) for i in range(len(named))] == list(named.values())


def test_no_documents_state_no_licence(spark):
    assert licenses.find_licenses(documents(spark, []), ["doc_id"]).collect() == []


def test_licences_are_found_without_the_word_licence(spark):
    texts = [f"{prose(i)}\n{prose(i + 500)}" for i in range(60)]
    texts += ["Distributed under the GNU GPL v2 or later.", "Released under GPLv3", "CC BY 4.0", f"{prose(1)}\nAll rights reserved.", "The album was released under the name of a friend."]
    found = {r.row.doc_id: (r.paragraph, r.family) for r in licenses.find_licenses(documents(spark, texts), ["doc_id"]).collect()}
    assert found == {60: (0, "gpl"), 61: (0, "gpl"), 62: (0, "cc-by"), 63: (1, "all-rights-reserved")}


def test_wrapped_licence_notices_are_found(spark):
    header = (
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n"
        "# (at your option) any later version."
    )
    texts = [f"{prose(i)}\n{prose(i + 500)}" for i in range(60)]
    texts += [f"{prose(1)}\n#\n{header}\n#\n{prose(2)}", header.replace("# ", "").replace(" ", "\n"), "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."]
    found = licenses.find_licenses(documents(spark, texts), ["doc_id"]).collect()
    assert sorted((r.row.doc_id, r.family) for r in found) == [(60, "gpl"), (61, "gpl"), (62, "apache-2.0"), (62, "mit")]
    assert [(r.paragraph, r.statement) for r in found if r.row.doc_id == 60] == [(2, "\n".join(header.split("\n")[:3]))]

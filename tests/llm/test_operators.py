"""The language-model operators on small tables made up here, against plain Python."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from coursestats.llm import (
    embedding_dedup, html_text, line_dedup, minhash_dedup, mixing, packing, quality, sharding,
    toxicity, url_filter,
)
from coursestats.llm.queries import URL_RULES, rank_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in "ka lo mi su te ra vo ne".split() for b in "den lir mos tan ful gra pek".split()]
SCHEMA = "doc_id long, text string, lang string, source string, kept string"
SCHEMA_COLUMNS = ["doc_id", "text", "lang", "source", "kept"]


def prose(rng, words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with near copies, repeated rows, NULLs and a column named like an output."""
    rng, rows = random.Random(4), []
    for group in range(12):
        base = prose(rng, rng.randint(30, 200)).split()
        for copy in range(rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = "changed" + str(rng.random())
            rows.append((" ".join(words), f"s{group % 4}"))
    rows += [(None, "s1"), ("", "s2"), (" \n\t ", None), ("two words", "s1"), ("two words", "s3"),
             (prose(rng, 30_000), "s0"), ("Ünï code < x\n\nx", None)]
    rows = [(i, text, "en", source, "x") for i, (text, source) in enumerate(rows)]
    return spark.createDataFrame(rows + rows[:2] + [(None, "no id", None, None, None)], SCHEMA)


def test_near_copies_match_brute_force(documents):
    def shingles(text):
        words = [w.encode().lower() for w in WORD.findall(text or "")]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in documents.collect() if r.doc_id is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = minhash_dedup.near_duplicate_documents(documents).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], i == group[i]) for i in sets}
    left = minhash_dedup.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.where("doc_id IS NOT NULL").collect()) == sorted(set(group.values()))


def test_crowded_regions_lose_no_near_copies(spark, monkeypatch):
    """A pair just above the limit that shares short prefixes only, among documents built on one passage."""
    rng = random.Random(141)

    def words(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]

    passage, shared = words(84), words(6)
    rows = [passage + shared + words(14) for _ in range(2)] + [passage + words(20) for _ in range(40)]
    monkeypatch.setattr(minhash_dedup, "CROWDED_ROWS", 2)
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 10)
    got = minhash_dedup.near_duplicate_documents(spark.createDataFrame(
        [(i, " ".join(row)) for i, row in enumerate(rows)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i == 1 else i for i in range(len(rows))}


def test_similar_sets_share_a_rare_shingle(spark, monkeypatch):
    """Every similar pair meets in a region that compares it, though all sets hold one passage."""
    rng = np.random.default_rng(6)
    passage = rng.integers(1, 2**63, 60, dtype="uint64")
    sets = [passage]
    for _ in range(150):
        base = sets[rng.integers(len(sets))] if rng.random() < 0.7 else passage
        kept = base[rng.random(len(base)) < rng.choice([0.85, 0.95, 1.0])]
        sets.append(np.union1d(kept, rng.integers(1, 2**63, rng.integers(0, 25), dtype="uint64")))
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 1)
    rows = spark.createDataFrame(
        [(i, i // 3, bytearray(np.sort(s).tobytes())) for i, s in enumerate(sets)],
        "first_id long, component long, shingles binary")
    regions = defaultdict(list)
    for r in minhash_dedup._rare_shingle_regions(rows, 75).collect():
        regions[r.prefix].append(r)
    compared = set()
    for members in regions.values():
        assert {r.region_rows for r in members} == {len(members)}
        assert {r.linked_rows for r in members} == {sum(r.linked for r in members)} != {len(members)}
        compared |= {(a.first_id, b.first_id) for a in members for b in members if not (a.linked and b.linked)}
    similar = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if a // 3 != b // 3
               and 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
    assert len(similar) > 100
    assert similar <= compared


def test_vectors_match_brute_force(spark):
    rng, rows = np.random.default_rng(2), []
    for _ in range(20):
        base = rng.normal(size=16)
        rows += [((base + rng.normal(size=16) * s).tolist(), int(rng.integers(2))) for s in (0, 0, 0.03, 0.08)]
    rows += [(None, 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), (rows[0][0], None), ([1.0], 0)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(
        [(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int"
    ), block_rows=8).collect()}
    group, links = list(range(len(rows))), Counter()
    for a in range(80):
        for b in range(a):
            x, y = np.array(rows[a][0]), np.array(rows[b][0])
            if rows[a][1] == rows[b][1] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {
        i: (links[i], group[i]) for i in range(len(rows))}


def test_finds_planted_pairs_of_vectors(spark):
    """Pairs just above the limit, hidden among vectors that have no partner."""
    rng = np.random.default_rng(8)
    base, noise = rng.normal(size=(2, 3000, 64))
    noise -= base * (base * noise).sum(axis=1, keepdims=True) / (base**2).sum(axis=1, keepdims=True)
    base, noise = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (base, noise))
    partner = 0.9805 * base + np.sqrt(1 - 0.9805**2) * noise
    rows = [(i, v.tolist(), i % 3 % 2) for part in (base, partner) for i, v in enumerate(part)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(
        [(k, *r[1:]) for k, r in enumerate(rows)], "vec_id long, embedding array<double>, label int"))
    linked = {r.vec_id: r.component_id for r in found.where("n_links > 0").collect()}
    assert sum(linked.get(i + 3000) == i for i in range(3000)) >= 2997
    assert all(component == i % 3000 for i, component in linked.items())


def test_quality_counts_match_plain_python(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in quality.judge_quality(documents).collect():
        words = WORD.findall(texts[r.doc_id])
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns


def test_sequences_hold_every_token_once(documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_pieces(packing.tokenize_documents(documents, rank_file())).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(set)
    for p in pieces:
        by_doc[p.doc_id][p.piece] = p.ids
        by_sequence[p.sequence_id].add((p.offset, p.length))
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for r in documents.collect():
        ids = [i for _, piece in sorted(by_doc[r.doc_id].items()) for i in piece]
        assert ids == plain.encode(r.text or "", add_special_tokens=False).ids + [0]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= sum(p.length for p in pieces) / 2048 + 1.5


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_is_encoded(space):
    encode = packing.text_encoder(rank_file())
    ids = encode("a" + space * 1_000_000 + "b").tolist()
    assert ids[0] == encode("a")[0] and ids[-1] in (encode(" b")[0], encode("b")[0]) and len(ids) > 3


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 100) for _ in range(400)), reverse=True)
    rooms, expected = [], []
    for length in lengths:
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else 100
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
        expected.append(100 - room)
    assert packing.best_fit_decreasing(lengths, 100)[1] == expected


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randint(20, 400)), "en", source, None)
            for i, source in enumerate(["a"] * 150 + ["b"] * 15 + [None] * 60)]
    rows += [(900, "", "en", "a", None), (901, None, "en", "b", None), (902, " \n", "en", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_sources(docs, mixing.ranked_weights(docs)).collect()
    taken, target, size = Counter(), {}, {}
    for r in mix:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    total = sum(size.values())
    assert target["b"] == pytest.approx(3 * size["b"])
    assert target["a"] == pytest.approx((total - 3 * size["b"]) / 4)
    assert target[None] == pytest.approx(3 * target["a"]) or target[None] == 3 * size[None]
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)
    assert {r.shard for r in mix if r.taken} == set(range(16)) and all((r.shard is None) == (not r.taken) for r in mix)
    copies = mixing.mixed_documents(docs, mixing.ranked_weights(docs))
    got = Counter(r.doc_id for r in copies.collect())
    assert copies.columns == docs.columns
    assert all(got[r.doc_id] == (round(r.taken / r.size) if r.size else 0) for r in mix if r.taken % (r.size or 1) == 0)


def test_small_sources_meet_their_targets_and_quotas_follow_the_quotients(spark):
    sizes = {"a": 40, "b": 60, "c": 9000, None: 2500, "d": 7}
    docs = spark.createDataFrame(
        [(i, "w " * size, "en", source, None) for i, (source, size) in enumerate(sizes.items())], SCHEMA)
    mix = {r.source: r for r in mixing.mix_sources(docs, mixing.ranked_weights(docs)).collect()}
    assert all(abs(r.taken - r.target) <= mixing.BLOCK_WORDS for r in mix.values())
    targets = spark.createDataFrame([(s, float(t)) for s, t in zip("abcde", (530, 470, 31, 1200, 3))], "source string, target double")
    quotas = {r.source: r.quotas for r in mixing.block_quotas(targets, 10, 7).collect()}
    for shard in range(1, 8):
        blocks = 223 * shard // 7
        won = sorted(((-r.target / (2 * j + 1), r.source) for r in targets.collect() for j in range(blocks)))[:blocks]
        assert {s: sum(q[:shard]) for s, q in quotas.items()} == {s: sum(w == s for _, w in won) for s in quotas}


ODD_NAMES = ["_id", "_copies", "_keep_id", "_order", "removed_lines", "row", "copy", "a.b", "n`t"]


def test_pipeline_stages_keep_columns_of_any_name(spark):
    rng = random.Random(12)
    rows = [(i, "the of and " + prose(rng, 80), f"s{i % 3}", *([i] * len(ODD_NAMES))) for i in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *ODD_NAMES])
    stages = [quality.keep_good_documents, line_dedup.clean_documents, minhash_dedup.drop_near_duplicates,
              lambda d: mixing.mixed_documents(d, mixing.ranked_weights(d))]
    for stage in stages:
        left = stage(docs)
        assert left.columns == docs.columns
        kept = left.collect()
        assert kept and all(r[3] == r[0] and r[-1] == r[0] for r in kept)


def test_few_documents_fill_all_shards(spark):
    docs = spark.createDataFrame([(i, f"text {i:03}") for i in range(100)], "doc_id long, text string")
    counts = Counter(r.shard for r in sharding.assign_shards(docs).collect())
    assert sorted(counts) == list(range(24)) and set(counts.values()) == {4, 5}


def test_shards_keep_equal_texts_together(documents):
    rows = sharding.assign_shards(documents, shards=5).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(rows) == documents.count() and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_cuts_give_the_smallest_largest_shard():
    rng = random.Random(8)
    for _ in range(30):
        sizes = [rng.randint(1, 30) for _ in range(9)]
        cuts = [0, *sharding.even_cuts(sizes, 3), 9]
        best = min(max(sum(sizes[:i]), sum(sizes[i:j]), sum(sizes[j:])) for i in range(10) for j in range(i, 10))
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best


def test_lines_on_many_sources_go(spark):
    rows = [(i, f"shared notice\nown line {i}\nlocal motto", "en", f"s{i % 9}" if i < 90 else "s0", None)
            for i in range(100)]
    rows = [(i, t.replace("local motto", "rest") if i % 9 > 4 else t, *r) for i, t, *r in rows]
    rows += [(200, None, None, None, None), (201, "", "en", "s1", None)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_boilerplate_lines(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == ("own line 0\nlocal motto", 1) and got[5] == ("own line 5\nrest", 1)
    assert got[200] == (None, 0) and got[201] == ("", 0)
    again = line_dedup.remove_boilerplate_lines(line_dedup.remove_boilerplate_lines(
        spark.createDataFrame(rows, SCHEMA)))
    assert again.columns == [*SCHEMA_COLUMNS, "removed_lines"] and again.agg({"removed_lines": "sum"}).first()[0] == 0


def test_url_rules_and_model(spark):
    urls = ["https://A.example.org/es/1", "http://x.org/a", "http://example.org/en/17?x=1", "ftp://b.com/de/#z",
            "http://b.com/fr/", "nothing", None, "http://forum.com", "http://c.net/de/9", "http://c.net/fr/9"] * 20
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES)
    rows = {r.page_id: r for r in got.collect()}
    assert [rows[i].rule for i in range(10)] == [
        "example.org/es/", "org/", "example.org/en/1", "com/de/", "com/fr/", None, None, None, None, None]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[6].path) == ("a.example.org", "/es/1", "", "")
    assert {r.verdict for r in rows.values()} == {"allow", "block"} and len(rows) == len(urls)


def test_toxic_wording_is_graded_on_unseen_texts(spark):
    rng = random.Random(3)

    def text(insults):  # invented words stand for insults
        words = prose(rng, 150).split() + ["zoglik"] * insults
        rng.shuffle(words)
        return " ".join(words)

    rows = [(i, text(0 if i % 4 else 2 + i % 5)) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.grade_toxicity(docs, labels).collect()}
    held_out = [got[i].toxic == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(held_out) > 0.97 and got[600].severity == got[601].severity == 0
    assert np.mean([got[i].severity for i in range(400, 600) if i % 20 == 4]) > np.mean(
        [got[i].severity for i in range(400, 600) if i % 20 == 0])


def test_pages_render_as_seen():
    page = """<head><title>no</title></head><style>p{}</style><p>One<p>Two <b>bold</b>&amp;
      more<div hidden>secret</div><ul><li>a<li>b<ol start=3><li>c</ol></ul>
      <table><tr><td>x<td>long<tr><td>wide cell<td>y</table><pre>a
  b</pre><span style="display: none">gone</span>end"""
    assert html_text.visible_text(page).split("\n") == [
        "One", "", "Two bold& more", "", "- a", "- b", "  3. c", "", "x          long", "wide cell  y",
        "", "a", "  b", "", "end"]
    assert html_text.visible_text(None) == "" and html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert minhash_dedup.near_duplicate_documents(docs).count() == 0
    assert packing.pack_pieces(packing.tokenize_documents(docs, rank_file())).count() == 0
    assert sharding.assign_shards(docs).count() == 0
    assert mixing.mix_sources(docs, mixing.ranked_weights(docs)).count() == 0
    assert line_dedup.remove_boilerplate_lines(docs).count() == 0
    assert quality.judge_quality(docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.grade_toxicity(docs, labels).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, URL_RULES).count() == html_text.extract_text(pages).count() == 0


@pytest.mark.parametrize("page, text", [
    ("a<![foo[x]]>b<![ x>c<?pi?>d", "abcd"),
    ("a<!-- never closed <p>b", "a"),
    ('<p style="visibility:hidden">no<b style="visibility: visible">yes</b>', "yes"),
    ('<p style="color:red" style="display:none">seen', "seen"),
    ("<details>no<summary>title</summary><p>no</details><details open><p>yes</details>", "title\n\nyes"),
    ("<table><tr><td colspan=2>wide<td>c<tr><td>a<td>b<td>c<tr><td rowspan=2>r<td>s<td>t<tr><td>u<td>v</table>",
     "wide     c\na     b  c\nr     s  t\n      u  v"),
])
def test_odd_markup(page, text):
    assert html_text.visible_text(page) == text


def test_unclosed_markup_takes_time_in_proportion_to_the_page():
    for start in ("<!--", "<!", "<?", "<![", "</", "<a "):
        assert html_text.visible_text("a" + start * 200_000).startswith("a")

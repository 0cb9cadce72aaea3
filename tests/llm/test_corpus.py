"""The corpus operators on small made-up tables, against plain-Python versions or exact round trips."""

import functools
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from quillguard.llm import chat, exact_dedup, imatch, minhash, mixing, packing, sharding, tokens, toxicity, warc
from quillguard.llm.components import connected_components
from quillguard.llm.tokens import vocabulary_path

DOCS = "doc_id long, text string, source string, digest string, size long"
WORDS = [f"w{i}" for i in range(400)]


def _text(start, n, *swaps):
    found = WORDS[start:start + n]
    for at in swaps:
        found[at] = "other"
    return " ".join(found)


# Null and empty texts, no id, repeated rows, equal texts, and columns named like the operators' own.
ROWS = [
    (1, _text(0, 100), "a", "x", 1), (2, _text(0, 100), "b", "x", 1), (3, _text(0, 100, 50), None, None, None),
    (4, None, "a", "x", 1), (5, "", "a", "x", 1), (6, " \n\t", "b", "x", 1), (7, "Two words", "b", "x", 1),
    (8, "two  WORDS", "c", "x", 1), (9, _text(200, 30), "a", "x", 1), (9, _text(200, 30), "a", "x", 1),
    (10, "Ünïcode ÉCOLE 😀 don't.", "é", "x", 1), (None, "no id", "a", "x", 1), (12, "long " * 5000, "c", "x", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_every_operator_accepts_an_empty_table(spark, empty):
    path = vocabulary_path()
    assert sharding.shard_documents(empty, sharding.even_tree()).count() == 0
    assert exact_dedup.deduplicate_table(empty).count() == 0
    assert minhash.near_duplicates(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    assert tokens.token_counts(empty, path).count() == 0
    assert imatch.fingerprints(empty, ["doc_id"], imatch.build_lexicon(empty)).count() == 0


def test_shards_are_full_and_grow_only_by_the_new_one(spark, docs):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    got = sharding.shard_documents(rows, sharding.even_tree()).collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(16)) and min(sizes.values()) > 180
    assert all(r.grown_shard in (r.shard, 16) for r in got) and any(r.grown_shard == 16 for r in got)
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    odd = sharding.shard_documents(docs, sharding.even_tree()).collect()
    assert len(odd) == len(ROWS) and len({(r.shard, r.slot) for r in odd}) == len(ROWS)


def test_a_changed_weight_moves_rows_only_on_its_path(spark):
    tree = sharding.even_tree()
    heavier = [s._replace(weight=3.0) if s.number == 0 else s for s in tree]
    rows = sharding.assign(sharding.assign(spark.range(4000), "id", tree, "old"), "id", heavier, "new")
    moved = {(r.old // 8, r.old // 4, r.new // 8, r.new // 4) for r in rows.filter("old != new").collect()}
    assert moved and all(new_region == 0 for _, _, new_region, _ in moved)  # never into the other region


def test_equal_texts_keep_the_newest_row(docs):
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    for r in exact_dedup.deduplicate_table(docs).collect():
        text = next(t for t in groups if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        newest = max((i for i in groups[text] if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (newest, len(groups[text]), r.doc_id == newest)
    assert sorted(r.doc_id or 0 for r in exact_dedup.drop_copies(docs).collect()) == [0, 2, 3, 5, 6, 7, 8, 9, 10, 12]


def test_a_table_loaded_twice_leaves_each_text_once(spark, docs):
    rows = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, "x", "a"), (None, "x", "b"), (2, "y", "a")],
                                 "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.text or "") for r in exact_dedup.drop_copies(rows).collect()) == [(0, "x"), (1, ""), (2, "y")]
    twice = exact_dedup.drop_copies(docs.unionByName(docs))
    assert twice.columns == docs.columns and twice.count() == len({text or "" for _, text, *_ in ROWS})


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint8).reshape(-1, 32)
    levels, slots = exact_dedup.build_levels(digests[:4000])
    assert sorted(slots) == list(range(4000))
    found = exact_dedup.find_slots(levels, digests)
    assert (found[:4000] == slots).all() and found.max() < 4000


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [" ".join(WORDS[(i * 37 + k * (i % 7 + 1)) % 400] for k in range(60)) for i in range(40)]
    edited = " ".join(texts[0].split()[:45] + texts[1].split()[:15])
    rows = spark.createDataFrame(list(enumerate([*texts, texts[0], edited, None, ""])), "doc_id long, text string")
    lexicon = imatch.build_lexicon(rows, 0.0)
    found = {r.doc_id: r.fingerprint for r in imatch.fingerprints(rows, ["doc_id"], lexicon).collect()}
    assert found[0] == found[40] and found[42] == found[43] and set(found[42]) == {"-"}
    pairs = spark.createDataFrame([(found[0], found[41]), (found[0], found[5]), (found[0], found[40])], "a string, b string")
    near, far, same = (r[0] for r in pairs.select(imatch.likeness(F.col("a"), F.col("b"))).collect())
    assert 1 == same > near > far >= 0


def _brute_components(rows, percent=85):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark, docs):
    chain = [(100 + i, _text(0, 120, *range(0, 6 * i, 6)), "a", "x", 1) for i in range(8)]
    rows = [r for r in ROWS if r[0] is not None] + chain
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == _brute_components(rows)
    assert minhash.near_duplicates(docs).filter("doc_id is null").first().kept


def test_the_corpus_keeps_no_near_duplicates_from_80_percent(spark):
    # Two changed words leave 106 of 126 shingles shared (84 %), three leave 101 of 131 (77 %).
    rows = [(1, _text(0, 120), "a", "x", 1), (2, _text(0, 120, 30, 60), "a", "x", 1), (3, _text(0, 120, 20, 50, 80), "a", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {i for i, (_, first) in _brute_components(rows, 80).items() if i == first} == {1, 3}
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_large_components_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 300)
    rows = [(i, _text(0, 100, i), "a", "x", 1) for i in range(5, 25)]
    assert {r.component_id for r in minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()} == {5}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)]
    got = {r.a: r.b for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 120)}}


def test_archives_round_trip(spark, scratch):
    html = "<p>é</p>" * 40
    pages = spark.createDataFrame([(1, "http://a/ b\r\nX: y", html), (3, None, html), (2, "u", html), (4, "u", "short"),
                                   (5, "u", "short"), (6, "u", None)], "page_id long, url string, html string")
    packages = warc.write_packages(warc.with_references(pages), f"{scratch}/archives")
    got = {r.page_id: r for r in warc.read_packages(packages).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: None}
    for r in pages.collect():
        payload = (r.html or "").encode()
        assert got[r.page_id].payload_bytes == len(payload)
        assert got[r.page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert got[r.page_id].payload in (payload, None)


def test_a_task_fills_several_packages(spark, scratch):
    pages = spark.range(100).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.col("id").cast("string").alias("html"))
    packages = warc.write_packages(warc.with_references(pages).coalesce(1), f"{scratch}/archives", package_bytes=3000)
    assert packages.count() > 2 and packages.agg(F.sum("records")).first()[0] == 100
    assert sorted(r.page_id for r in warc.read_packages(packages).collect()) == list(range(100))


def test_zip64_fields_are_read():
    extra = (1).to_bytes(2, "little") + (24).to_bytes(2, "little") + b"".join(v.to_bytes(8, "little") for v in (7, 8, 9))
    assert warc._wide_fields(extra, 0xFFFFFFFF, 0xFFFFFFFF, 0xFFFFFFFF) == (8, 9)
    assert warc._wide_fields(b"", 7, 8, 9) == (8, 9)


def _library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary_path())


@functools.cache
def _counts():
    return tokens.WordCounts(vocabulary_path())


def test_token_counts_are_the_librarys(docs):
    library = _library()
    for r in tokens.token_counts(docs, vocabulary_path()).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


@settings(deadline=None)
@given(st.text(st.sampled_from("aBé9İΣ '.,!<|>\n\t ́中"), max_size=40), st.integers(1, 9))
def test_chunks_compose_to_the_whole(text, size):
    counts = _counts()
    text += "<|endoftext|> It's."
    assert tokens.count_tokens(text, counts, size) == len(counts.tokenizer.encode(text, add_special_tokens=False).ids)


def test_packing_places_every_id_once(docs):
    library = _library()
    got = packing.pack_documents(docs.filter("doc_id != 9"), vocabulary_path()).collect()
    for doc_id, text, *_ in ROWS:
        if doc_id in (None, 9):
            continue
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        at = 0
        for r in sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start):
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part.tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.WINDOW
    assert packing.packed_sequences(docs, vocabulary_path()).filter(F.length("ids") != 4 * packing.WINDOW).count() == 0


def test_the_corpus_ends_in_sequences_of_token_ids(spark, docs):
    library, found = _library(), {}
    for sequence in corpus_pipeline.pack(spark, docs.filter("doc_id != 9"), "").collect():
        ids, at = np.frombuffer(sequence.ids, "<u4"), 0
        assert len(ids) == packing.WINDOW
        for part in sequence.documents:
            assert part.offset == at
            at += part.length
            found.setdefault(part.doc_id, {})[part.start] = ids[part.offset:at].tolist()
        assert not ids[at:].any()
    texts = {doc_id: text or "" for doc_id, text, *_ in ROWS if doc_id not in (None, 9)}
    assert {i: sum((parts[k] for k in sorted(parts)), []) for i, parts in found.items()} == {
        i: [*library.encode(text, add_special_tokens=False).ids, packing.END_ID] for i, text in texts.items()}


@given(st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_matches_a_linear_search(lengths):
    numbers, offsets = packing.best_fit_decreasing(np.array(lengths, np.int64), 64)
    open_windows = []
    for length in sorted(lengths, reverse=True):
        fits = [w for w in open_windows if w >= length]
        if fits:
            open_windows.remove(min(fits))
        open_windows.append((min(fits) if fits else 64) - length)
    assert len(set(numbers)) == len(open_windows)
    taken = {(n, o + k) for n, o, length in zip(numbers, offsets, lengths) for k in range(length)}
    assert len(taken) == sum(lengths)


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, " ".join(WORDS[:1 + i % 9]), "abc"[min(i % 10, 2)], "x", 1) for i in range(300)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    total = sum(r.size for r in got)
    for source in "abc":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 3 * own[0].source_size
        assert all(r.taken <= 3 * r.size for r in own)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(total)
    assert mixing.mix(docs).count() == len(ROWS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_conversations_round_trip_and_share_turns(spark):
    # Made-up chat turns; some hold the template's own control strings.
    hard = "\\### Assistant: </turn> ok\\"
    rows = [(i, t, role, text) for i in range(30) for t, (role, text) in enumerate(
        [("system", "be kind"), ("user", hard), ("assistant", f"{hard}{i % 3}"), ("assistant", None)])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = vocabulary_path(chat.VOCABULARY)
    trees = chat.build_trees(table, path).collect()
    assert sum(len(t.turns) for t in trees) < len(rows) / 2
    for limit in (10 ** 6, 20):  # the second cuts conversations into parts
        got = chat.conversation_digests(chat.read_turns(chat.build_trees(table, path, limit), path)).collect()
        assert len(got) == 30
        for r in got:
            own = [(role, text or "") for i, _, role, text in rows if i == r.conv_id]
            learned = "".join(text for role, text in own if role == "assistant")
            assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
            assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


@given(st.text(st.sampled_from("\\#: </turn>htc\n"), max_size=30))
def test_escapes_are_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text and "###" not in escaped and "</turn>" not in escaped


def test_threats_count_before_and_after_their_target():
    # Made-up threats.
    def threat(text):
        return toxicity.Grammar({}).evidence(text)[toxicity.KINDS.index("threat")]

    assert threat("I will kill you.") == threat("you I will kill") > 0
    assert threat("I will hurt and kill you") == threat("you I will hurt and kill") > threat("I will kill you")
    for harmless in ("kill the lights. You know", "never kill you", "kill the lights, said she", "kill the lights"):
        assert threat(harmless) == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; "zorgling" stands for an insult that no list has.
    rows = [(i, f"{WORDS[i % 400]} {WORDS[i * 7 % 400]} {'zorgling' + 'xyz'[i % 3] if i % 5 == 0 else 'fine'} {WORDS[i * 3 % 400]}.")
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (1002, "I will kill you.")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, ~toxicity.held_out())
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all(got[i].predicted == int(i % 5 == 0) for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0)
    assert got[1000].score == got[1001].score < 0.5
    assert got[1002].predicted == 1  # no labelled text holds a threat


def test_no_operator_writes_outside_the_shared_folder(spark, docs):
    before = set(os.listdir("."))
    exact_dedup.deduplicate_table(docs).count()
    assert set(os.listdir(".")) == before


@pytest.mark.parametrize("percent", [80, 85])
def test_many_sets_are_linked_as_if_all_were_compared(monkeypatch, percent):
    rng = np.random.default_rng(percent)
    template = np.arange(100)
    sets = [np.unique(np.concatenate([template[rng.random(100) < 0.98], rng.integers(1000, 10 ** 6, 90)])) for _ in range(60)]
    sets += [np.unique(np.where(rng.random(len(s)) < rng.choice([0.02, 0.08, 0.12]), rng.integers(10 ** 7, 10 ** 8, len(s)), s))
             for s in sets[:40] for _ in range(3)] + sets[:5] + [np.array([5]), np.array([5]), np.array([5, 6])]
    found = minhash.link_sets(sets, percent)
    monkeypatch.setattr(minhash, "FEW_SETS", 10 ** 6)
    assert (found == minhash.link_sets(sets, percent)).all() and 30 < len(set(found)) < len(sets) - 20


def test_pages_of_one_template_are_not_compared():
    rng = np.random.default_rng(1)
    sets = [np.concatenate([np.arange(200), rng.integers(1000, 2 ** 40, 200)]) for _ in range(3000)]
    sets = [np.unique(s) for s in sets]
    starts = np.cumsum([0, *map(len, sets)])
    possible = minhash.RareFirst(np.unique(np.concatenate(sets), return_inverse=True)[1], starts, 80)
    assert sum(len(possible.after(i, len(sets))) for i in range(len(sets))) < 100


def test_token_ids_before_full_stops_are_the_librarys():
    known = tokens.WordIds(vocabulary_path())
    words = [f"ab{chr(c)}{mark}" for c in range(0x30000) if chr(c).isalnum() and not 0x3400 <= c < 0xA000 and not 0xAC00 <= c < 0xD7A4
             and c < 0x20000 for mark in ".,"]
    want = known.tokenizer.encode_batch_fast(words, add_special_tokens=False)
    assert [w for w, e in zip(words, want) if known[w] != known.value(e.ids)] == []


def test_unrelated_texts_without_telling_terms_differ(spark):
    rows = spark.createDataFrame([(i, f"word{i}") for i in range(600)], "doc_id long, text string")
    none = spark.createDataFrame([], "term long")
    found = imatch.fingerprints(rows, ["doc_id"], none)
    assert found.select("fingerprint").distinct().count() == 600
    assert {len(r.fingerprint) for r in found.collect()} == {len(imatch.SAMPLES) * imatch.SUBSETS * imatch.HASH_DIGITS}


def test_hadoop_addresses_are_known_to_arrow():
    assert [warc.arrow_uri(u) for u in ("s3a://b/x", "file:/tmp/x", "hdfs://n:1/x", "dbfs:/x", "/tmp/x")] == [
        "s3://b/x", "file:/tmp/x", "hdfs://n:1/x", "file:///dbfs/x", "/tmp/x"]

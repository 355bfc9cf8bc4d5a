"""Corpus operators on small made-up rows, against brute force, hashes and held-out accuracy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracefidelity.llm.decontamination import find_contamination
from tracefidelity.llm.exact import MAX_DEPTH, duplicate_groups, further_bits, grow_directory
from tracefidelity.llm.language import learn_profiles, nearest_profile
from tracefidelity.llm.mixing import mix_sources, mixed_documents
from tracefidelity.llm.near_duplicates import LONGEST, SHORTEST, TREES, lengthen_prefixes, prefix_length, similar_documents
from tracefidelity.llm.repeats import remove_repeats, suffix_array
from tracefidelity.llm.scoring import RisingSequence, score_texts, train_model
from tracefidelity.llm.sharding import place_in_shards
from tracefidelity.llm.toxicity import learn_toxicity, toxicity_score
from tracefidelity.llm.url_filter import judge_urls
from tracefidelity.session import TableStore

COLUMNS = "doc_id long, text string, lang string, source string, size string"


def words(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 100_000, n))


#: Made-up rows: null, empty, wordless, copies, a repeated row, near copies and a long text.
ROWS = [
    (1, None, None, None, "x"),
    (2, "", "en", "a", "x"),
    (3, "!!! ---", "en", "a", "x"),
    (4, words(1, 200), "en", "a", "x"),
    (5, words(1, 200).upper(), "en", "b", "x"),
    (6, words(1, 198) + " other end", None, "b", "x"),
    (7, words(2, 20_000), "de", "b", "x"),
    (8, "one two", "de", None, "x"),
    (8, "one two", "de", None, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def test_exact_groups(docs):
    rows = duplicate_groups(docs).collect()
    assert len(rows) == len(ROWS)
    found = {r.doc_id: r for r in rows}
    assert (found[1].keep_id, found[2].keep_id, found[4].keep_id, found[4].group_size) == (2, 2, 5, 2)
    assert found[5].text_sha256 == hashlib.sha256(ROWS[4][1].lower().encode()).hexdigest()
    assert sum(r.kept for r in rows if r.doc_id == 8) == 1


def test_directory_splits_only_what_is_overfull():
    assert grow_directory({0: 5, 1 << 13: 5}, 10) == [0]
    assert len(set(grow_directory({0: 8, 1 << 12: 8, 1 << 13: 4}, 10))) == 3


def test_slots_of_a_full_directory_go_on_splitting(docs):
    assert further_bits({3: 10, 4: 11, 5: 41}, 10, MAX_DEPTH) == {4: 1, 5: 3} and further_bits({3: 99}, 10, 5) == {}
    assert sorted(duplicate_groups(docs, bucket_bytes=1).collect()) == sorted(duplicate_groups(docs).collect())


def test_similar_documents_share_a_class(docs):
    rows = similar_documents(docs).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(ROWS)
    assert {found[i].class_id for i in (4, 5, 6)} == {4}
    assert len({found[i].class_id for i in (1, 2, 3, 4, 7, 8)}) == 6
    assert found[6].n_links > 0 and found[7].n_links == 0 and found[8].class_size == 2


@pytest.mark.parametrize(("task_texts", "crowd"), [(4000, 50), (20, 4)])
def test_every_similar_document_is_a_link(spark, task_texts, crowd):
    # Made-up pages of one template: groups of near copies, some of them twice, in a common frame.
    rng, frame, texts = np.random.default_rng(8), words(20, 150), []
    for group in range(12):
        body = words(100 + group, 100).split()
        for _ in range(8):
            copy = list(body)
            copy[rng.integers(0, 100)] = f"x{rng.integers(0, 10**6)}"
            copy[rng.integers(0, 100)] = f"x{rng.integers(0, 10**6)}"
            texts.append(f"{frame} {' '.join(copy)}")
    texts += texts[::5]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    expected = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    rows = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), task_texts, crowd).collect()
    assert [r.n_links for r in sorted(rows)] == expected
    assert len({r.class_id for r in rows}) == 12


def test_crowded_prefixes_grow_only_as_far_as_every_text_allows(spark, scratch):
    # Made-up signatures: 20 texts share the shortest prefix in all trees, 20 others in two trees.
    per_tree = LONGEST - SHORTEST
    rows = [(i, list(range(TREES)), [i] * (TREES * per_tree), 4) for i in range(20)]
    rows += [(i, [900, 901] + [i * 100 + t for t in range(2, TREES)], [7] + [i] * (TREES * per_tree - 1), 4) for i in range(20, 40)]
    texts = spark.createDataFrame(rows, "text_key long, nodes array<long>, rest array<int>, n_bytes int")
    found = {r.text_key: r.nodes for r in lengthen_prefixes(texts, TableStore(spark, scratch), 10).collect()}
    assert len({found[i][0] for i in range(20)}) == 20 and len({found[i][0] for i in range(20, 40)}) == 20
    assert found[25][2:] == rows[25][1][2:]
    lengths = spark.range(TREES + 1).select(prefix_length(F.col("id"))).collect()
    missed = [(1 - 0.8**SHORTEST) ** (TREES - n) * (1 - 0.8 ** r[0]) ** n for n, r in enumerate(lengths)]
    assert max(missed) <= 0.001 and lengths[1][0] == LONGEST and lengths[TREES][0] == 4


def test_suffix_array_equals_sorted_suffixes():
    for text in (b"a", b"aaaa", b"mississippi", bytes(np.random.default_rng(0).integers(0, 3, 400, dtype=np.uint8))):
        expected = sorted(range(len(text)), key=lambda i, text=text: text[i:])
        assert list(suffix_array(np.frombuffer(text, np.uint8))) == expected


def test_repeats_go_everywhere(spark):
    shared = words(3, 60)
    texts = [words(4, 40) + shared + words(5, 40), words(6, 40) + shared + words(7, 40), "z" * 300, None, shared[:150]]
    kept = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert shared not in kept[0].kept.decode() and shared not in kept[1].kept.decode()
    assert len(shared) <= kept[0].n_removed <= len(shared) + 4 and kept[0].n_spans == 1
    assert kept[2].n_removed == 300 and kept[3].n_bytes == 0 and kept[4].n_removed == 0


def test_contamination_by_window_and_short_item(spark, docs):
    items = spark.createDataFrame([(1, " ".join(words(1, 200).split()[50:70])), (2, "One, TWO"), (3, None)], "item_id long, text string")
    found = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert (found[4].n_hit, found[4].item_ids, found[4].contaminated) == (20, [1], True)
    assert (found[8].n_hit, found[8].item_ids) == (2, [2])
    assert found[1].n_words == 0 and not found[7].contaminated


def test_mix_stays_near_targets(spark):
    rows = [(i, words(i, 20), f"s{i % 3}") for i in range(600)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for target in {r.target for r in mixed}:
        taken = sum(r.size * r.copies for r in mixed if r.target == target)
        sources = sum(r.size for r in mixed if r.target == target) / mixed[0].source_size
        assert abs(taken - target * sources) <= 20 * sources
    assert {r.copies for r in mixed} <= {0, 1, 2}


def test_repeated_rows_are_taken_in_part(spark):
    rows = [(1, "a b c d", "x")] * 500 + [(i, "a b", "y") for i in range(10, 310)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    for size, doc_ids in ((4, {1}), (2, set(range(10, 310)))):
        of_source = [r for r in mixed if r.doc_id in doc_ids]
        assert abs(sum(r.size * r.copies for r in of_source) - of_source[0].target) <= size
    expected = sum(r.copies for r in mixed if r.doc_id == 1)
    assert mixed_documents(docs).where("doc_id = 1").count() == expected


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    placed = place_in_shards(spark.createDataFrame([(i, "same text") for i in range(2000)], "doc_id long, text string"), 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 230 <= len(slots) <= 270


def test_language_of_unseen_texts(spark):
    known = [("the cat and the dog are in the house with them", "en"), ("der hund und die katze sind in dem haus mit ihnen", "de")]
    profiles = learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    unseen = spark.createDataFrame([("the house and the dog",), ("die katze und der hund",), ("12 ...",), (None,)], "text string")
    assert [r[0] for r in unseen.select(nearest_profile(profiles)("text")["lang"]).collect()] == ["en", "de", "und", "und"]


def test_toxic_texts_score_higher(spark):
    # Made-up insults stand for real ones.
    rows = [(i, words(i, 30) + (" blarghead" if i % 4 == 0 else "")) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = [r[0] for r in texts.orderBy("doc_id").select(toxicity_score(learn_toxicity(texts, labels))("text")).collect()]
    assert min(scores[200::4]) > 0.5 > max(scores[201::4])


def test_rising_sequence_finds_what_it_holds():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000, dtype=np.uint64))
    code = RisingSequence.encode(values)
    assert (code.find(values) == np.arange(len(values))).all() and (code.find(values + np.uint64(1 << 41)) == -1).all()


def test_model_prefers_known_order(spark, docs):
    levels = train_model(spark.createDataFrame([("red green blue",)] * 9 + [("blue",)], "text string"))
    rows = score_texts(spark.createDataFrame([(1, "red green blue"), (2, "blue green red"), (3, None)], "doc_id long, text string"), levels)
    first, second, empty = rows.orderBy("doc_id").collect()
    assert first.score > first.base_score and first.score > second.score
    assert (first.n_tokens, first.n_known, empty.n_tokens) == (4, 4, 1) and levels.total == 38


def test_given_rules_and_mined_rules(spark):
    urls = [f"http://a.example.com/de/{i}" for i in range(50)] + [f"http://b.example.net/en/{i}" for i in range(50)]
    urls += ["http://x.example.org/de/1", "HTTP://X.NET/de", None, "no address"]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert (found[0].rule, found[50].rule, found[101].rule) == ("example.com/de/", "example.net/en/", "net/")
    assert found[100].rule is None and found[100].verdict == "block"
    assert (found[102].host, found[102].path, found[102].verdict) == ("", "", "allow")


def test_rare_tokens_of_long_addresses_are_mined(spark):
    # Made-up addresses: the 10 most frequent tokens say nothing, those after them tell the verdict.
    common = "/".join(f"part{i}" for i in range(10))
    urls = [f"http://{start}/{common}/{i}" for start in ("example.com/de", "example.net/en") for i in range(50)]
    urls += [f"http://example.org/{lang}/{common}" for lang in ("de", "en")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, basket_tokens=4).collect()}
    assert (found[100].verdict, found[101].verdict) == ("block", "allow")
    assert "path:de" in found[100].mined_tokens and found[100].confidence == 1.0


@pytest.mark.parametrize("operator", [duplicate_groups, similar_documents, remove_repeats, mix_sources, place_in_shards])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_passages_with_letters_that_change_at_word_ends_are_found(spark):
    # A made-up passage: a sigma has another lower-case form at the end of a word.
    passage = " ".join(["ΟΔΟΣ.ΑΒ"] * 7)
    docs = spark.createDataFrame([(1, passage), (2, "ΑΒ")], "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    found = {row.doc_id: (row.n_hit, row.contaminated) for row in find_contamination(docs, items).collect()}
    assert found == {1: (14, True), 2: (0, False)}

"""Exact, line and SimHash deduplication against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from odd_documents import ODD_TEXTS, documents, odd_documents

from curbside.llm import exact_dedup, line_dedup, simhash_dedup
from curbside.llm.components import connected_components


def brute_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("bucket_entries", [1, 3, 1024])
def test_exact_copies_match_brute_force(spark, bucket_entries):
    texts = [*ODD_TEXTS, *[f"text {k % 40}" for k in range(200)]]
    docs = documents(spark, texts, extra="key slot bucket keep_id")
    found = exact_dedup.mark_copies(docs, exact_dedup.build_index(docs, bucket_entries)).collect()
    assert sorted(map(tuple, found)) == brute_copies(enumerate(texts))


def test_full_buckets_are_split(spark):
    index = exact_dedup.build_index(documents(spark, [f"text {k}" for k in range(300)]), 8)
    assert index.groupBy("bucket").count().filter("count > 8").isEmpty()
    assert index.count() == 300


def test_exact_copies_of_odd_tables(spark):
    docs = odd_documents(spark)
    assert exact_dedup.mark_copies(docs, exact_dedup.build_index(docs)).count() == docs.count()
    none = documents(spark, [])
    assert exact_dedup.mark_copies(none, exact_dedup.build_index(none)).isEmpty()


def passage(name: str, lines: int = 4) -> list[str]:
    return [f"{name} line {k} " + " ".join(f"{name}{k}w{i}" for i in range(15)) for k in range(lines)]


def test_repeated_passages_stay_once(spark):
    shared = passage("shared")
    texts = [
        "\n".join(["own start", *shared, "own end"]),
        "\n".join(["another", "start", *shared, "other end"]),  # shifted by a line
        "\n".join([*shared[:2], "short repeat"]),  # 38 words: too short to cut
        "\n".join(shared),
        " ".join(f"w{i}" for i in range(60)),
        " ".join(f"w{i}" for i in range(60)) + "\nthe long line above repeats alone",
        None,
        "",
    ]
    docs = documents(spark, texts, extra="windows document removed_lines key")
    found = {row.doc_id: row for row in line_dedup.remove_repeated_passages(docs).collect()}
    assert found[0].text == texts[0]
    assert (found[1].text, found[1].removed_lines) == ("another\nstart\nother end", 4)
    assert found[2].text == texts[2]
    assert (found[3].text, found[3].removed_lines) == ("", 4)
    assert (found[4].text, found[5].text) == (texts[4], "the long line above repeats alone")
    assert (found[6].text, found[7].text) == (None, "")
    assert found[0].key == "own"


def test_passages_repeated_within_a_document_and_many_times(spark):
    shared = passage("often", 5)
    texts = ["\n".join([*shared, "middle", *shared]), *["\n".join([f"start {k}", *shared]) for k in range(300)]]
    found = {row.doc_id: row.text for row in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: "\n".join([*shared, "middle"])} | {k + 1: f"start {k}" for k in range(300)}


def test_passages_that_start_and_end_inside_lines_are_cut(spark):
    words = [f"p{i}" for i in range(59)]
    texts = [
        "before it " + " ".join(words[:17]) + "\n" + " ".join(words[17:42]) + "\n" + " ".join(words[42:]) + " after it",
        "other start " + " ".join(words[:17]) + "\n" + " ".join(words[17:42]) + "\n" + " ".join(words[42:]) + " other end",
        "one line with " + " ".join(words[:50]) + " in its middle",
        "one word less " + " ".join(words[:49]) + " stays",
        "first line " + " ".join(words) + "\nnext line",
    ]
    found = {row.doc_id: row.text for row in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "other start other end", 2: "one line with in its middle", 3: texts[3], 4: "first line\nnext line"}


def test_passages_shared_only_by_edited_copies_are_cut(spark):
    words = [f"e{i}" for i in range(400)]
    edited = ["edit" if i % 40 == 20 else word for i, word in enumerate(words)]  # no 50 words in a row are those of the first text
    texts = [" ".join(words), " ".join(edited), " ".join(["start", *edited[100:300], "end"])]
    found = {row.doc_id: row.text for row in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "start end"}


def test_splitting_gaps_between_boundaries_keeps_the_seeds(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(kinds)}" for _ in range(600)) for kinds in (1, 2, 5, 40, 10_000) for _ in range(8)]
    found = []
    for splits in (0, 1, line_dedup.GAP_SPLITS):
        monkeypatch.setattr(line_dedup, "GAP_SPLITS", splits)
        found.append(sorted((row.document.doc_id, row.at, row.key) for row in line_dedup._seeds(documents(spark, texts)).collect()))
    assert found[0] and found[0] == found[1] == found[2]


def shared_runs(texts, kind=set) -> set[str]:
    """All runs of 50 words that stand in more than one text; with ``kind=list`` also those that one text repeats."""
    split = [(text or "").split() for text in texts]
    seen = Counter(run for words in split for run in kind(" ".join(words[k : k + 50]) for k in range(len(words) - 49)))
    return {run for run, n in seen.items() if n > 1}


def test_line_dedup_keeps_every_row_and_every_distinct_long_passage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = {row.doc_id: row.text for row in docs.collect()}
    after = {row.doc_id: row.text for row in line_dedup.remove_repeated_passages(docs).collect()}
    assert before.keys() == after.keys()
    repeated = shared_runs(before.values())
    assert repeated and not repeated & shared_runs(after.values())
    # A line is cut only where it holds a part of a repeated passage; every other line still stands in full.
    lines = {" ".join(line.split()) for text in after.values() for line in (text or "").split("\n")}
    passages = "\n".join(shared_runs(before.values(), list))
    for line in (line.split() for text in before.values() for line in (text or "").split("\n")):
        pairs = [" ".join(line[k : k + 2]) for k in range(max(1, len(line) - 1))]
        assert not line or " ".join(line) in lines or any(pair in passages for pair in pairs)
    words = {word for text in after.values() for word in (text or "").split()}
    assert all(word in words for text in before.values() for word in (text or "").split())
    odd = odd_documents(spark)
    assert line_dedup.remove_repeated_passages(odd).count() == odd.count()
    assert line_dedup.remove_repeated_passages(documents(spark, [])).isEmpty()


def brute_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [word for word in lowered.split(" ") if word]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force():
    texts = [text for text in ODD_TEXTS if not text or len(text) < 1000] + ["A b C d E f", "one two three four", "a b c d e f g"]
    assert [simhash_dedup.fingerprint(text) for text in texts] == [brute_fingerprint(text) for text in texts]


def brute_groups(values: list[int]) -> list[int]:
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(values)):
            for b in range(a):
                if (values[a] ^ values[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("long_list", [2, 1024])
def test_links_connect_what_brute_force_connects(spark, long_list):
    draw = random.Random(long_list)
    values = []
    for _ in range(25):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 7)):
            values.append(value)
            for bit in draw.sample(range(64), draw.randrange(1, 7)):
                value ^= 1 << bit
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(value, node) for node, value in enumerate(signed)], "fingerprint long, node long")
    groups = {row.node: row.component for row in connected_components(simhash_dedup.fingerprint_links(nodes, long_list)).collect()}
    assert [groups.get(node, node) for node in range(len(values))] == brute_groups(values)


def test_near_duplicates_without_an_id(spark):
    docs = documents(spark, ["a text", "another text"]).selectExpr("nullif(doc_id, 0) AS doc_id", "text", "lang", "source", "n_chars")
    assert sorted(row.text for row in simhash_dedup.drop_near_duplicates(docs).collect()) == ["a text", "another text"]


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(0, 60)]
    star = [(100 + k, 100) for k in range(1, 40)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (200, 201), (201, 200)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100 + k: 100 for k in range(40)} | {200: 200, 201: 200}


def test_one_document_of_each_near_copy_group_stays(spark):
    base = " ".join(f"word{k}" for k in range(8000))
    texts = ["something else entirely here now", base, base.replace("word200 ", "changed "), base, None, ""]
    docs = documents(spark, texts, extra="node fingerprint component_id n")
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 4]
    odd = simhash_dedup.drop_near_duplicates(odd_documents(spark)).collect()
    assert sorted(row.text for row in odd if row.doc_id is None) == ["", "same text twice"]
    assert [row.doc_id for row in odd].count(4) == 1
    assert simhash_dedup.drop_near_duplicates(documents(spark, [])).isEmpty()

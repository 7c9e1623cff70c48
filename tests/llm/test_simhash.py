import random
import re

import xxhash
from pyspark.sql import functions as F

from bioscope.llm import simhash
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force(spark):
    texts = [t for t in ODD_TEXTS if not t or len(t) < 100_000] + ["The Cat SAT on the MÄT today", "b " * 70_000]
    for text in texts:
        assert simhash.fingerprint(text) % (1 << 64) == brute_force(text), repr(text)[:60]


def test_links_are_exactly_the_pairs_within_distance(spark):
    pick = random.Random(5)
    prints = {0, 1, (1 << 64) - 1, 1 << 63, (1 << 63) + 7}
    for _ in range(40):
        base = pick.getrandbits(64)
        prints.add(base)
        for _ in range(8):  # neighbours 1 to 6 bits away, in any segment
            prints.add(base ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 6))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    near = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4
    assert sorted((r.a, r.b) for r in got) == sorted((a, b) for a in signed for b in signed if a < b and near(a, b))


def test_groups_and_first_documents(spark):
    long = " ".join(f"word{i}" for i in range(400))
    texts = [None, long, "quite another text with words of its own", long.upper(), "", long + " end"]
    docs = documents(spark, texts, clashing=True)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[0] == groups[4] == 0 and groups[1] == groups[3] == 1 and groups[2] == 2
    kept = simhash.keep_first(docs)
    assert kept.schema == docs.schema and {0, 1, 2} <= {r.doc_id for r in kept.collect()} <= {0, 1, 2, 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, e = (" ".join(f"{name}{i}" for i in range(300)) for name in ("river", "boat", "stone", "cloud"))
    rows = [(None, a), (None, a.upper()), (None, b), (3, b), (5, c), (5, c), (5, e), (None, e)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == sorted([(a, None), (b, 3), (c, 5), (e, 5)])


def test_a_large_group_is_reached_over_many_links(spark):
    # Made up: a chain of fingerprints that each differ in 4 bits, with ids in random order, and many copies of one.
    pick = random.Random(8)
    prints = [0]
    for k in range(15):
        prints.append(prints[-1] | 0b1111 << 4 * k)
    prints += [0b11111 << 30] * 60 + [pick.getrandbits(64) for _ in range(20)]
    ids = pick.sample(range(1000), len(prints))
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in zip(ids, prints)], "doc_id long, fingerprint long")
    expected = {}
    for start in range(len(prints)):
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            near = {j for j in range(len(prints)) if (prints[at] ^ prints[j]).bit_count() <= 4} - seen
            seen |= near
            todo += near
        expected[ids[start]] = min(ids[j] for j in seen)
    got = {r.doc_id: r.component_id for r in simhash.grouped(rows).collect()}
    assert got == expected


def test_no_machine_holds_the_whole_index(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_machine_holds_the_numbers_of_all_kept_documents(spark):
    kept = simhash.keep_first(documents(spark, ["one text", "quite another", None]))
    assert kept.count() == 3
    kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

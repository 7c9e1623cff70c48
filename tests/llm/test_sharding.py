from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bioscope.llm import sharding
from tests.llm.rows import documents


def placements(df, name="shard"):
    return {r.doc_id: r[name] for r in df.collect()}


def test_growth_moves_documents_only_into_the_new_shard(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"))
    before = placements(sharding.placed(docs, sharding.layout(40)))
    after = placements(sharding.placed(docs, sharding.layout(41)))
    assert {after[d] for d in before if after[d] != before[d]} == {40}
    sizes = Counter(before.values())
    assert len(sizes) == 40 and max(sizes.values()) < 1.25 * min(sizes.values())


def test_weight_change_stays_within_its_subtree(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"))
    tree = sharding.layout(40)
    heavier = {s: (r, k, 3.0 if s == 5 else w) for s, (r, k, w) in tree.items()}
    before, after = placements(sharding.placed(docs, tree)), placements(sharding.placed(docs, heavier))
    moved = [(before[d], after[d]) for d in before if before[d] != after[d]]
    region = lambda s: tree[s][0]
    assert moved and all(region(b) == region(5) for _, b in moved)
    assert all(b // 4 == 5 // 4 for a, b in moved if region(a) == region(5))


def test_slots_are_gapless_and_columns_stay(spark):
    docs = documents(spark, ["x"] * 500 + [None], clashing=True).withColumnRenamed("shard", "other")
    placed = sharding.placed(docs, sharding.layout(3))
    assert placed.columns == [*docs.columns, "shard"]
    slots = defaultdict(list)
    for r in sharding.numbered(placed, "shard", "doc_id", together=40).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 501
    assert sharding.placed(docs.limit(0), sharding.layout(3)).count() == 0


def test_query_covers_every_document(spark, release_odd):
    rows = sharding.document_shards(spark, release_odd)
    assert rows.count() == spark.read.parquet(f"{release_odd}/documents.parquet").count()

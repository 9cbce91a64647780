"""Fingerprints and groups against all pairs."""

import re

import pytest
import xxhash

from flowsentry.llm.simhash import group_near_duplicates, keep_one_of_each, links

from .helpers import rows


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_without_ids_or_with_shared_ids_keep_one_document(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[1]), (5, texts[2]), (5, texts[2])], "doc_id bigint, text string")
    assert rows(keep_one_of_each(docs)) == sorted([(None, texts[0]), (5, texts[1]), (5, texts[2])], key=repr)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_every_pair_within_the_distance_is_linked(spark, distance):
    import random

    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = sorted({b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 3))) for b in base for _ in range(12)})
    signed = [v - (v >> 63 << 64) for v in values]
    found = {(r.a, r.b) for r in links(spark.createDataFrame([(v,) for v in signed], "print bigint"), distance).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}


def test_anchors_are_never_broadcast(spark, capsys):
    links(spark.range(9).withColumnRenamed("id", "print"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [anchor" in plan and "Broadcast" not in plan


def test_documents_are_never_broadcast(spark, capsys):
    group_near_duplicates(spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, None)], "doc_id bigint, text string")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [fingerprint" in plan and "BroadcastHashJoin [fingerprint" not in plan

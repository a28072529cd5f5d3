import random

from savant.llm import simhash
from savant.llm.components import connected_components


def test_pieces_of_a_crowded_bucket_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)  # made-up fingerprints around a few centres, most of which share their blocks
    centres = [rng.getrandbits(63) for _ in range(3)]
    prints = sorted({c ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for c in centres for _ in range(60)} | {centres[0] ^ 0xFFFF})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def components() -> dict:
        return {r.node: r.root for r in connected_components(simhash.near_links(table)).collect()}

    whole = components()
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert components() == whole and len(whole) > 100
    near = {(a, b) for a in prints for b in prints if a != b and bin(a ^ b).count("1") <= 3}
    assert all(whole[a] == whole[b] for a, b in near) and set(whole) == {a for a, _ in near}

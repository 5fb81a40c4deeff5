"""Product recommendations on small made-up purchases."""

from tillroll.operators import recommend


def test_a_bag_that_goes_with_everything(spark):
    """A buyer gets the best partners of a bag that they do not own, from a few rows and not from the whole catalogue."""
    affinity = spark.createDataFrame([(0, i, 1 + (i * 37 % 1000) / 1000) for i in range(1, 1001)], "bought long, product long, lift double")
    best = [p for _, p in sorted((-(1 + (i * 37 % 1000) / 1000), i) for i in range(1, 1001))]
    owners = {1: [0], 2: [0, *best[:40]], 3: [0, *best[1:100:2]]}
    found = recommend.candidates(spark.createDataFrame(list(owners.items()), "buyer long, items array<long>"), affinity, 5).collect()
    for buyer, items in owners.items():
        offered = [r.product for r in sorted((r for r in found if r.buyer == buyer), key=lambda r: (r.reason.score, r.product))]
        assert [p for p in offered if p not in items][:5] == [p for p in best if p not in items][:5]
        assert len(offered) == len(items) + 5

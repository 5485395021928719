import random

from pyspark.sql import functions as F

from scorewright.operators.ordering import number_rows


def test_number_rows_matches_sorted_enumeration_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # one group holds about a third of all rows; null is its own group
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        rows.append((g, rnd.randint(0, 50), i))
    df = spark.createDataFrame(rows, "g string, t int, seq int")
    got = number_rows(df, ["g"], [F.col("t").desc(), "seq"], partitions=7).collect()
    want = {}
    by_group = {}
    for g, t, seq in rows:
        by_group.setdefault(g, []).append((-t, seq))
    for g, items in by_group.items():
        for pos, (_, seq) in enumerate(sorted(items), start=1):
            want[seq] = pos
    assert len(got) == len(rows)
    assert {r["seq"]: r["position"] for r in got} == want


def test_number_rows_global(spark):
    df = spark.createDataFrame([(f"t{i:03d}",) for i in range(200)][::-1], "team string")
    got = {r["team"]: r["choice"] for r in number_rows(df, [], ["team"], "choice", partitions=5).collect()}
    assert got == {f"t{i:03d}": i + 1 for i in range(200)}

import datetime as dt

from quillguard.operators import serving

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


REQ = [("a", None, 0), ("b", None, 0), ("c", 0, 0), ("d", -1, 0), ("e", 5, 100), ("f", 10, 200)]
WR = [("a", 9), ("b", 11), ("c", 1), ("e", 50), ("f", 205), ("f", 206)]


def test_collisions_need_two_contents(spark):
    ev = spark.createDataFrame([(1, "x", "u", "m"), (2, "x", "u", "m"), (3, "y", "u", "m"), (4, "y", None, "m"),
                                (5, "y", None, "m")], "seq long, id string, user_id string, message string")
    out = [tuple(r) for r in serving.id_collisions(ev).collect()]
    assert out == [("y", 3, 2, 3, 5)]

"""The fan-out left join equals a plain left outer join."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from citysnap.operators.joins import left_join_area, left_join_area_fanout

AREAS = st.sampled_from(["A", "B", "C", None])


@settings(max_examples=15, deadline=None)
@given(
    left_areas=st.lists(AREAS, max_size=4, unique=True),
    right=st.lists(st.tuples(AREAS, st.sampled_from(["x", "y", None])), max_size=8),
)
def test_fanout_join_equals_left_join(spark, left_areas, right):
    left = spark.createDataFrame([(a, f"t{i}") for i, a in enumerate(left_areas)], "AREA_CD string, TEMP string")
    r = spark.createDataFrame(right, "AREA_CD string, EVENT_COUNT string")
    plain = Counter(tuple(row) for row in left_join_area(left, r).select("AREA_CD", "TEMP", "EVENT_COUNT").collect())
    fanout = Counter(tuple(row) for row in left_join_area_fanout(left, r).select("AREA_CD", "TEMP", "EVENT_COUNT").collect())
    assert plain == fanout

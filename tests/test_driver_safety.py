"""Drivers' distances and unsafe events from a few legs."""

from driftline.plans.trips import driver_safety


def test_legs_count_for_the_driver_at_their_end(spark):
    legs = spark.createDataFrame([
        (1, "Overspeed", True, 20.0), (1, "Overspeed", True, None), (1, "Lane Departure", True, 30.0), (1, "Lane Departure", True, None), (1, "Normal", False, 50.0),
        (2, "Normal", False, None), (None, "Overspeed", True, 9.0), (3, None, False, 10.0)], "driver_id long, event_type string, unsafe boolean, km double")
    drivers = spark.createDataFrame([(1, "Ada ", "L"), (2, "Bo", None), (8, "No", "Trips")], "id long, first_name string, last_name string")
    got = sorted(tuple(r) for r in driver_safety(legs, drivers).collect())
    assert got == [(1, "Ada ", "L", 5, 100.0, 4, 4.0, "Lane Departure"), (2, "Bo", None, 1, 0.0, 0, None, None), (3, None, None, 1, 10.0, 0, 0.0, None)]
